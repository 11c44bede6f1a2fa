"""Detect toxic passages regardless of the length of the surrounding clean text.

Each token is scored by its log-odds of coming from a toxic text, and a linear scan finds all
maximal-scoring segments. Long clean texts contain high-scoring segments by chance, so scores are
converted to E-values: the expected number of such segments in clean text of the same length
(Karlin and Altschul, 1990). A document's evidence is the sum of its segments' positive surprisals
(negative log E-values).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, explode, zeroifnull

from wiretally.llm.arrays import count_pairs
from wiretally.llm.batches import Columns, Record, map_column, map_texts
from wiretally.llm.corpus import sample_labelled_texts
from wiretally.llm.logistic import fit_logistic, sigmoid
from wiretally.llm.parity_sketch import iter_shingle_sets
from wiretally.llm.segments import Segment, find_maximal_segments
from wiretally.llm.steps import checkpoint_step, checkpoint_with_metrics
from wiretally.llm.words import TokenizedTexts, lookup_indices, split_terms
from wiretally.workspace import release_scratch_tables

# Tokens are also counted by prefix, so rare word forms share counts with known ones.
_STEM_LENGTH = 4
# Dirichlet prior pseudo-count per term, split between the classes like the overall counts.
_PRIOR_COUNT = 2.0
# A term gets its own score only if it meets the minimum log-odds and the minimum support (log
# likelihood ratio against chance). All other tokens share one negative score, the drift.
_MIN_LOG_ODDS = 2.0
_MIN_SUPPORT = 6.0
_WEAKEST_DRIFT = -0.01
_COMPARED_SHINGLES, _MIN_NOVELTY = 16, 0.6

_RESULT_SCHEMA = """score double, evidence double,
    passages array<struct<start: long, end: long, score: double, p_value: double>>"""


@dataclass(frozen=True)
class Lexicon:
    """Toxic and clean document frequencies of each discriminative term.

    `toxic_share` is the fraction of the counts over all terms that comes from toxic texts.
    """

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float
    drift: float

    def segments(
        self, tokens: TokenizedTexts, labels: np.ndarray | None = None
    ) -> Iterator[list[Segment]]:
        """Yield each text's maximal segments, using leave-one-out counts if `labels` is given."""
        rows = tokens.rows()
        scores = np.zeros(len(tokens.ids))
        for forms in _tokens_and_stems(tokens.vocabulary):
            term_ids = lookup_indices(forms, self.terms)[tokens.ids]
            idx = np.flatnonzero(term_ids >= 0)
            toxic = self.toxic[term_ids[idx]]
            clean = self.clean[term_ids[idx]]
            if labels is not None:
                toxic = toxic - labels[rows[idx]]
                clean = clean - (1 - labels[rows[idx]])
            scores[idx] = np.maximum(scores[idx], self._log_odds(toxic, clean))
        hits = np.flatnonzero(scores)
        scored_hits = list(
            zip((hits - tokens.offsets[rows[hits]]).tolist(), scores[hits].tolist())
        )
        for start, stop in pairwise(hits.searchsorted(tokens.offsets).tolist()):
            yield find_maximal_segments(scored_hits[start:stop], self.drift)

    def _log_odds(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return the smoothed log-odds where they are significant, and 0 elsewhere."""
        share = self.toxic_share
        total = np.maximum(toxic + clean, 1)
        log_odds = np.log(
            (toxic / share + _PRIOR_COUNT) / (clean / (1 - share) + _PRIOR_COUNT)
        )
        support = toxic * np.log(np.maximum(toxic, 1) / (total * share))
        support += clean * np.log(np.maximum(clean, 1) / (total * (1 - share)))
        return np.where(
            (log_odds >= _MIN_LOG_ODDS) & (support >= _MIN_SUPPORT), log_odds, 0.0
        )


@dataclass(frozen=True)
class TailDistribution:
    """Exponential tail of segment scores in clean text: segments per token and decay rate."""

    density: float
    decay: float

    def surprise(self, scores: np.ndarray, num_tokens: int) -> np.ndarray:
        """Return the negative log E-value of each score for clean text of `num_tokens` tokens."""
        return self.decay * (scores - _MIN_LOG_ODDS) - np.log(
            self.density * max(num_tokens, 1)
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    tail: TailDistribution
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Train on at most `max_examples` labelled documents, keeping at most `max_terms` terms.

    Calibration uses leave-one-out scores so that it reflects behaviour on unseen texts.
    Null labels, texts without words, and exact or near duplicates are ignored. With no examples,
    every text scores 0.5.
    """
    sample_df = checkpoint_step(
        sample_labelled_texts(docs, labels, label_col, max_examples)
    )
    examples = sample_df.join(
        broadcast(checkpoint_step(_deduplicate_examples(sample_df))), "doc_id"
    )
    lexicon = _learn_lexicon(examples, max_terms)

    def score_leave_one_out(batch: pa.RecordBatch) -> Columns:
        tokens = split_terms(batch["text"])
        segments_per_text = lexicon.segments(tokens, batch["label"].to_numpy())
        scores = [
            [segment.score for segment in segments] for segments in segments_per_text
        ]
        return {"label": batch["label"], "tokens": tokens.counts(), "scores": scores}

    schema = "label int, tokens long, scores array<double>"
    scored_rows = sorted(map_texts(examples, score_leave_one_out, schema).collect())
    release_scratch_tables(sample_df)
    clean_rows = [row for row in scored_rows if not row.label]
    excess_scores = [
        score - _MIN_LOG_ODDS for row in clean_rows for score in row.scores
    ]
    # Add one pseudo-segment with the decay rate of exact log-odds so the fit is always defined.
    tail = TailDistribution(
        density=(len(excess_scores) + 1) / (sum(row.tokens for row in clean_rows) + 1),
        decay=(len(excess_scores) + 1) / (sum(excess_scores) + 1),
    )
    evidence = [
        _sum_evidence(tail.surprise(np.array(row.scores), row.tokens))
        for row in scored_rows
    ]
    return ToxicityModel(
        lexicon, tail, *_calibrate(evidence, [row.label for row in scored_rows])
    )


def score_toxicity(
    text: Column, model: ToxicityModel, max_p_value: float = 0.05
) -> Column:
    """Return a struct of a text's toxicity probability (`score`), `evidence` and `passages`.

    A passage is reported if the probability of a score at least as high in clean text of the same
    length is at most `max_p_value`; `start` and `end` are UTF-8 byte offsets. Null and empty texts
    have no passages and get the zero-evidence score. Each text is scanned in full, independently of
    other rows and columns, so duplicates get the same score and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> list[Record]:
        tokens = split_terms(texts)
        per_text = zip(
            model.lexicon.segments(tokens),
            tokens.offsets.tolist(),
            tokens.counts().tolist(),
        )
        results = []
        for segments, offset, num_tokens in per_text:
            surprisal = model.tail.surprise(
                np.array([s.score for s in segments]), num_tokens
            )
            evidence = _sum_evidence(surprisal)
            passages = [
                (
                    tokens.starts[offset + s.start],
                    tokens.ends[offset + s.end - 1],
                    s.score,
                    p_value,
                )
                for s, p_value in zip(segments, -np.expm1(-np.exp(-surprisal)))
                if p_value <= max_p_value
            ]
            score = sigmoid(model.intercept + model.slope * np.log1p(evidence))
            results.append({"score": score, "evidence": evidence, "passages": passages})
        return results

    return map_column(text, score_batch, _RESULT_SCHEMA)


def _sum_evidence(surprisal: np.ndarray) -> float:
    return float(surprisal[surprisal > 0].sum())


def _tokens_and_stems(vocabulary: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the tokens and their stems. A trailing hyphen keeps stems distinct from tokens."""
    return vocabulary, pc.utf8_replace_slice(vocabulary, _STEM_LENGTH, 1 << 62, "-")


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Return the ids of examples that are first to contain most of their bottom-k shingle hashes.

    A toxic text with many near duplicates would otherwise make all its harmless words look toxic.
    """

    def get_bottom_k_shingles(texts: pa.Array) -> list[np.ndarray]:
        return [
            hashes[:_COMPARED_SHINGLES].view(np.int64)
            for hashes in iter_shingle_sets(texts, 5)
        ]

    first_doc_id = F.min("doc_id").over(Window.partitionBy("label", "shingle"))
    return (
        sample_df.withColumn(
            "lowest", map_column(col("text"), get_bottom_k_shingles, "array<long>")
        )
        .withColumn("shingle", explode("lowest"))
        .select("doc_id", (col("doc_id") == first_doc_id).cast("int").alias("is_first"))
        .groupBy("doc_id")
        .agg(avg("is_first").alias("novelty"))
        .filter(col("novelty") >= _MIN_NOVELTY)
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> Columns:
    tokens = split_terms(batch["text"])
    labels = batch["label"].to_numpy()
    terms = pa.concat_arrays(_tokens_and_stems(tokens.vocabulary)).dictionary_encode()
    token_term_ids = terms.indices.to_numpy().reshape(2, -1)[:, tokens.ids].ravel()
    rows, term_ids, _ = count_pairs(np.tile(tokens.rows(), 2), token_term_ids)
    num_terms = len(terms.dictionary)
    clean, toxic = (
        np.bincount(term_ids[labels[rows] == label], minlength=num_terms)
        for label in (0, 1)
    )
    return {"term": terms.dictionary, "toxic": toxic, "clean": clean}


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    sums = {name: zeroifnull(F.sum(name)) for name in ("toxic", "clean")}
    batch_counts = map_texts(
        examples, _count_document_frequencies, "term string, toxic long, clean long"
    )
    agg_exprs = (expr.alias(name) for name, expr in sums.items())
    terms = checkpoint_with_metrics(
        batch_counts.groupBy("term").agg(*agg_exprs), **sums
    )
    total_toxic = terms.totals["toxic"] + 1
    total_clean = terms.totals["clean"] + 1

    # This prefilter keeps every term that could be significant, even with one clean text held out.
    margin = col("toxic") - (col("clean") - 1) * (
        np.exp(_MIN_LOG_ODDS) * total_toxic / total_clean
    )
    share = total_toxic / (total_toxic + total_clean)
    candidates = terms.rows.filter(
        (margin > 0) & (col("toxic") * -np.log(share) >= _MIN_SUPPORT)
    )
    top_terms = candidates.orderBy(margin.desc(), "term").limit(max_terms).toArrow()
    toxic = top_terms["toxic"].to_numpy()
    clean = top_terms["clean"].to_numpy()
    drift = np.log1p(-toxic.sum() / total_toxic) - np.log1p(-clean.sum() / total_clean)
    return Lexicon(
        top_terms["term"].combine_chunks(),
        toxic,
        clean,
        share,
        min(drift, _WEAKEST_DRIFT),
    )


def _calibrate(evidence: list[float], labels: list[int]) -> tuple[float, float]:
    """Fit toxicity probability to the evidence using Platt scaling with smoothed targets."""
    num_toxic = sum(labels)
    num_clean = len(labels) - sum(labels)
    if not num_toxic or not num_clean:
        return float(np.log((num_toxic + 1) / (num_clean + 1))), 0.0
    targets = np.where(labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    intercept, (slope,) = fit_logistic(
        np.log1p(evidence)[:, None], targets, np.ones(len(labels))
    )
    return intercept, float(slope)
