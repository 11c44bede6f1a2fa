"""Classify a flow's web service from its statistics alone.

The model is naive Bayes on binned features. It is as accurate here as a decision tree, but
trains on any number of flows in one aggregation, whereas a tree needs one pass per level.
It is stored as a table with one row per observed (label, bin), so it fits any number of labels.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    pmod,
    struct,
    trim,
    when,
    xxhash64,
)

from wiretally.operators.lookup import SkewAwareJoiner, lookup
from wiretally.sinks import Store
from wiretally.workspace import (
    MaterializedData,
    release_scratch_tables,
    create_scratch_table,
    materialize_with_stats,
)

PREDICTIONS_TABLE = "service_predictions"
ACCURACY_TABLE = "service_accuracy"

# Additive smoothing: the pseudocount per label and bin, and the approximate bins per feature.
_SMOOTHING, _BINS_PER_FEATURE = 0.01, 300
# Approximate number of model rows (32 bytes each) sent to the tasks in each scoring pass.
_MODEL_ROWS_PER_PASS = 500_000
# Number of flows and of labels per scoring tile, sized to fit in the CPU cache.
_TILE_SIZE = 192

# Feature expressions, scaled to a bin width of 1. Addresses, ports and dates are excluded.
FEATURES = (
    "proto",
    "2 * log1p(pktTotalCount)",
    "log1p(octetTotalCount)",
    "8 * log1p(min_ps)",
    "4 * log1p(max_ps)",
    "4 * log1p(avg_ps)",
    "5 * log1p(f_avg_ps)",
    "5 * log1p(b_avg_ps)",
    "log1p(1000 * flowDuration)",
    "2 * log1p(1000 * min_piat)",
    "2 * log1p(1000 * max_piat)",
    "2 * log1p(1000 * try_divide(flowDuration, pktTotalCount - 1D))",
    "20 * try_divide(f_octetTotalCount, octetTotalCount)",
    "30 * try_divide(f_pktTotalCount, pktTotalCount)",
)


def classify_web_services(
    flows: DataFrame, store: Store, model_path: str
) -> float | None:
    """Train and save a model, write its predictions and accuracy, and return the accuracy.

    Flows starting in every fifth second are held out, so duplicates cannot leak across the
    train/test split. Predictions cover held-out flows and those packet inspection could not label.
    """
    labelled = flows.withColumn("actual", service_label())
    is_training = isnotnull("actual") & ~(col("flowStart") % 5).eqNullSafe(0)
    train_model(labelled.filter(is_training)).write.parquet(model_path)
    model = flows.sparkSession.read.parquet(model_path)
    predictions = predict_services(labelled.filter(~is_training), model)
    store.replace(
        PREDICTIONS_TABLE,
        predictions.select("flow_key", "flowStart", "actual", "predicted"),
    )

    is_correct = (col("actual") == col("predicted")).cast("int")
    metrics = count("actual").alias("held_out_flows"), avg(is_correct).alias("accuracy")
    store.replace(ACCURACY_TABLE, store.read(PREDICTIONS_TABLE).agg(*metrics))
    return store.read(ACCURACY_TABLE).first().accuracy


def service_label() -> Column:
    """Return `web_service` trimmed and lowercased, or null where packet inspection failed."""
    label = lower(trim("web_service"))
    return when(~label.isin("", "unknown"), label)


def train_model(flows: DataFrame) -> DataFrame:
    """Fit a model to raw flows, using `actual` as the label column.

    A flow's log probability under a `label` is that label's `base` plus the `gain` of each `bin`
    of the flow that was observed with the label in training.
    """
    label_count = F.sum("count").over(Window.partitionBy("label")) / len(FEATURES)
    unseen_bin_log_prob = log(
        _SMOOTHING / (label_count + _SMOOTHING * _BINS_PER_FEATURE)
    )
    return (
        flows.select(
            col("actual").alias("label"), explode(_bin_features()).alias("bin")
        )
        .groupBy("label", "bin")
        .count()
        .select(
            "bin",
            "label",
            (log(label_count) + len(FEATURES) * unseen_bin_log_prob).alias("base"),
            log1p(col("count") / _SMOOTHING).alias("gain"),
        )
    )


def predict_services(flows: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `predicted` service to raw flows; load a saved model with `spark.read.parquet`.

    Each distinct bin vector is scored once, against the labels that share a bin with it. A flow
    with no known bins falls back to the label with the highest `base`, or null for an empty model.
    """
    model_with_ids = model.withColumn("label_id", xxhash64("label"))
    hashed_flows = flows.withColumn("shape", xxhash64(_bin_features()))
    vectors = hashed_flows.select(
        "shape", _bin_features().alias("bins")
    ).dropDuplicates(["shape"])
    best_labels = _stage_best_labels(vectors, model_with_ids.drop("label"))
    label_names = model_with_ids.select("label_id", "label").distinct()
    with_label_ids = SkewAwareJoiner(hashed_flows, ["shape"]).lookup(
        best_labels, "left"
    )
    labelled = lookup(with_label_ids, label_names, ["label_id"], "left")
    (fallback,) = model.agg(F.max(struct("base", "label"))["label"]).first()
    return labelled.select(
        *flows.columns, coalesce("label", lit(fallback)).alias("predicted")
    )


def _stage_best_labels(vectors: DataFrame, model: DataFrame) -> MaterializedData:
    """Materialize the highest-scoring `label_id` for each `bins` vector, keyed by `shape`.

    Nearly every label shares a bin with any flow, so a row per vector and label would far exceed
    the input size. Scores stay local to the tasks, which get one bounded shard of labels per pass.
    """
    staged_model = materialize_with_stats(model, as_table=True)
    num_shards = max(math.ceil(staged_model.count / _MODEL_ROWS_PER_PASS), 1)

    def score_shard(df: DataFrame, shard_id: int) -> DataFrame:
        shard = staged_model.rows.filter(
            pmod("label_id", lit(num_shards)) == shard_id
        ).toArrow()

        def score_batch(bins: pa.Array) -> pa.Array:
            return _best_scores(
                bins.flatten().to_numpy().reshape(-1, len(FEATURES)), shard
            )

        shard_best = arrow_udf(score_batch, "score double, label_id long")("bins")
        return df.withColumn(
            "best", greatest("best", shard_best) if shard_id else shard_best
        )

    for shard_id in range(num_shards - 1):
        previous_vectors = vectors
        vectors = create_scratch_table(score_shard(vectors, shard_id))
        release_scratch_tables(previous_vectors)
    best_labels = materialize_with_stats(
        score_shard(vectors, num_shards - 1).select("shape", "best.label_id"),
        as_table=True,
    )
    release_scratch_tables(vectors, staged_model.rows)
    return best_labels


def _best_scores(bins: np.ndarray, model: pa.Table) -> pa.Array:
    """Return the highest `score` and its `label_id` for each row of bins; ties go to the higher id.

    Only labels that share a bin with the row are considered. If there are none, the id is null.
    """
    bin_ids, bin_indices = np.unique(bins, return_inverse=True)
    bin_indices = bin_indices.reshape(bins.shape)
    model = model.filter(np.isin(model["bin"], bin_ids)).sort_by(
        [("label_id", "descending")]
    )
    labels, bases, gains = (
        model[name].to_numpy() for name in ("label_id", "base", "gain")
    )
    _, label_offsets, label_indices = np.unique(
        ~labels, return_index=True, return_inverse=True
    )
    model_bin_indices = bin_ids.searchsorted(model["bin"].to_numpy())
    best_scores = np.full(len(bins), -np.inf)
    best_ids = np.zeros(len(bins), np.int64)
    for label_start in range(0, len(label_offsets), _TILE_SIZE):
        tile = label_offsets[label_start : label_start + _TILE_SIZE]
        entries = slice(
            *label_indices.searchsorted([label_start, label_start + _TILE_SIZE])
        )
        weights = np.zeros((len(bin_ids), len(tile)))
        weights[model_bin_indices[entries], label_indices[entries] - label_start] = (
            gains[entries]
        )
        for row_start in range(0, len(bins), _TILE_SIZE):
            rows = slice(row_start, row_start + _TILE_SIZE)
            total_gain = weights[bin_indices[rows, 0]]
            for feature_bins in bin_indices[rows, 1:].T:
                total_gain += weights[feature_bins]
            scores = np.where(
                total_gain > 0, np.floor(1e6 * (bases[tile] + total_gain)), -np.inf
            )
            tile_max = scores.max(axis=1)
            tile_best_ids = labels[tile][scores.argmax(axis=1)]
            best_ids[rows] = np.where(
                tile_max > best_scores[rows], tile_best_ids, best_ids[rows]
            )
            best_scores[rows] = np.maximum(tile_max, best_scores[rows])
    columns = pa.array(best_scores), pa.array(best_ids, mask=np.isneginf(best_scores))
    return pa.StructArray.from_arrays(columns, ["score", "label_id"])


def _bin_features() -> Column:
    """Return a hashed bin id for each feature; missing values get a separate bin."""
    bin_exprs = (
        f"xxhash64({index}, floor({feature}))" for index, feature in enumerate(FEATURES)
    )
    return array(*map(expr, bin_exprs))
