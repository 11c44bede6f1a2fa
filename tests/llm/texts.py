"""Synthetic text and document generators for testing the corpus operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "version",
    "spans",
    "key",
    "score",
    "rank",
    "words",
    "host",
    "label",
    "cut",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: object, length: int) -> list[str]:
    """Return random words with a Zipf-like frequency distribution."""
    rng = random.Random(str(seed))
    return [_number_to_word(int(20_000 ** rng.random())) for _ in range(length)]


def generate_words_with_boilerplate(seed: object, length: int) -> list[str]:
    """Return random words where four of every ten form a boilerplate phrase shared across documents."""
    rng = random.Random(str(seed))
    words = generate_words((seed, "own"), length)
    for start in range(0, length - 3, 10):
        words[start : start + 4] = generate_words(("phrase", rng.randrange(5_000)), 4)
    return words


def _number_to_word(number: int) -> str:
    syllables = ("ba", "ke", "li", "mo", "nu", "ra", "sé", "ti", "vo", "zu")
    return "".join(syllables[int(digit)] for digit in str(number))


def apply_random_edits(words: Sequence[str], num_edits: int, seed: object) -> list[str]:
    """Replace, insert or delete words at random positions."""
    rng = random.Random(str(seed))
    edited = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[position : position + num_removed] = [
            f"x{rng.randrange(10**9)}"
        ] * num_added
    return edited


def text(*parts: Sequence[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split_raw_words(body: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", body or "")


def words(body: str | None) -> list[str]:
    return split_raw_words((body or "").translate(_LOWER))


def make_edge_case_docs() -> list[Doc]:
    """Return documents covering nulls, empty, non-ASCII and very long text, and duplicate rows and IDs."""
    duplicate_doc = (-5, text(generate_words("repeated", 70)))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f"),
        (-4, "ÉCOLE École\u00a0x \x1c\x00 𝔘 中文\r\nOne\nOne"),
        duplicate_doc,
        duplicate_doc,
        (-6, text(generate_words("first version", 60))),
        (-6, text(generate_words("second version", 60))),
        (None, text(generate_words("no id", 60))),
        (None, None),
        (2**62, text(generate_words("long", 60_000))),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to test name collisions."""
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string()).repartition(
        3, "doc_id"
    )
    return docs_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def labels(spark: SparkSession, rows: Iterable[tuple], label_column: str) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), **{label_column: pa.int32()})
