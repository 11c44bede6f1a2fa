"""Top-N rows and the dominant category per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, min_by, negative, struct

from wiretally.operators.lookup import lookup


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the top `n` rows of each group with their rank in `place`.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only
    `n` rows per task. `order_by` should break all ties that matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_per_group_with_ties(
    df: DataFrame, keys: Sequence[str], score_col: str, n: int = 1
) -> DataFrame:
    """Return all rows with one of their group's top `n` scores; `place` is the dense rank.

    Null scores rank last and tie with each other. Any number of rows may tie, so the top
    scores are computed first and then joined back to the rows to avoid skew.
    """
    if n == 1:
        top_scores = df.groupBy(*keys).agg(
            F.max(score_col).alias(score_col), lit(1).alias("place")
        )
    else:
        top_scores = top_n_per_group(
            df.select(*keys, score_col).distinct(), keys, [desc(score_col)], n
        )
    return lookup(df, top_scores, [*keys, score_col])


def dominant_category(
    df: DataFrame, keys: Sequence[str], category_col: str, weight: Column
) -> DataFrame:
    """Return each group's category with the largest `weight`, an aggregate such as a sum.

    The result has the keys, the category, its `weight` and the group's `total_weight`. A null
    weight ranks last; ties are broken by ascending category, nulls last.
    """
    sort_key = struct(
        isnull("weight"), negative("weight"), isnull(category_col), category_col
    )
    return (
        df.groupBy(*keys, category_col)
        .agg(weight.alias("weight"))
        .groupBy(*keys)
        .agg(
            min_by(category_col, sort_key).alias(category_col),
            F.max("weight").alias("weight"),
            F.sum("weight").alias("total_weight"),
        )
    )
