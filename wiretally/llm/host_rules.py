"""Document- and host-level quality rules, implemented with native Spark expressions only.

If most of a host's documents fail a rule, its remaining documents are rejected too. Failure rates
are noisy for small hosts, so every rate is shrunk towards the mean host rate using a beta prior
estimated from all hosts.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    size,
    trim,
    var_pop,
    when,
)

from wiretally.llm import text_columns as text
from wiretally.operators.lookup import SkewAwareJoiner
from wiretally.workspace import create_scratch_table, materialize_with_stats

_WINDOW = 3
# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1_000.0


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates; `strength` is its effective sample size in documents."""

    mean: float
    strength: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def default_rules() -> dict[str, Column]:
    """Return each rule's failure condition over the columns of `compute_text_counts`."""
    n_words = col("n_words")
    return {
        "too_short": n_words < 50,
        "repetitive": 2 * col("n_repeat_words") > n_words,
        "many_symbols": 4 * col("n_symbols") > n_words,
        "repeated_lines": 2 * col("n_dup_lines") > col("n_lines"),
        "odd_word_length": ~col("word_chars").between(2 * n_words, 20 * n_words),
    }


def host_of(source: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, without `www.`; null if empty."""
    host_pattern = (
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    return nullif(regexp_extract(lower(trim(source)), host_pattern, 1), lit(""))


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `host` and the counts over `text` used by the quality rules."""
    body = text.null_to_empty("text")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": col("symbols"),
        "n_dup_lines": text.count_duplicates(lines),
        "n_repeat_words": text.count_words_in_duplicate_ngrams(
            words, col("keys"), _WINDOW
        ),
        "n_lines": size(lines),
    }
    return (
        docs.withColumns(
            {
                "words": text.extract_words(body),
                "lines": text.extract_nonblank_lines(body),
            }
        )
        .withColumn("symbols", regexp_count(body, lit("[#*$%&|<>]")))
        .withColumn("keys", text.ngram_keys(words, _WINDOW))
        .select(
            "doc_id",
            "host",
            *(n.cast("long").alias(name) for name, n in counts.items()),
        )
    )


def evaluate_documents(
    docs: DataFrame,
    source_col: str = "source",
    rules: Mapping[str, Column] | None = None,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, text counts, `failed_rules`, host-level results and `kept` for each row.

    `source_col` names the URL or host column. A document is kept if it passes every rule and its
    host's smoothed failure rate is at most `max_failure_rate`. Texts are read once and never
    shuffled. Host results use a broadcast join if they are small and a salted join otherwise.

    Null or empty text fails as too short, and long text is never truncated. Rows without a host
    are evaluated on the document rules alone and have null host columns. Duplicate rows are all
    counted, other columns are ignored, and empty input yields no rows.
    """
    rules = default_rules() if rules is None else rules
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    doc_counts = compute_text_counts(
        docs.select("doc_id", host_of(col(source_col)).alias("host"), "text")
    )
    doc_results = create_scratch_table(doc_counts).withColumn(
        "failed_rules", array_compact(violations)
    )
    host_results = materialize_with_stats(
        evaluate_hosts(doc_results, max_failure_rate), as_table=True
    )
    is_accepted = (size("failed_rules") == 0) & ~col("host_rejected").eqNullSafe(True)
    return (
        SkewAwareJoiner(doc_results, ["host"])
        .lookup(host_results, "left")
        .withColumn("kept", is_accepted)
    )


def evaluate_hosts(doc_results: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Aggregate `failed_rules` into a smoothed failure rate and rejection flag per `host`."""
    hosts = create_scratch_table(
        doc_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("host_documents"),
            count_if(size("failed_rules") > 0).alias("host_failures"),
        )
    )
    rate = fit_prior(hosts).shrink(col("host_failures"), col("host_documents"))
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Estimate the prior by the method of moments, weighting hosts equally regardless of size.

    Observed rates vary due to both real differences between hosts and sampling noise. Only the
    variance in excess of sampling noise determines the prior's spread around the mean.
    """
    rate = col("host_failures") / col("host_documents")
    moments = avg(rate), var_pop(rate), avg(1 / col("host_documents"))
    mean, variance, sampling_noise = hosts.agg(*moments).first()
    if not variance or sampling_noise == 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))
