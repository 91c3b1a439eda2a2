"""Single-pass approximate aggregations with bounded memory.

Sketches are merged in two stages, first within groups of input partitions, so that no task has to
read a sketch from every partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

_MERGE_GROUPS = 256

# 2**14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14

# The error of a frequent-items sketch with k counters is at most this factor * row count / k.
_FREQUENT_ITEMS_ERROR = 3.5


def _merge_group() -> Column:
    return spark_partition_id() % _MERGE_GROUPS


def estimate_distinct_counts(typed_links: DataFrame) -> DataFrame:
    """Return exact link counts and approximate distinct instance, form and article counts, per class and for ``All``."""
    distinct_cols = {"n_instances": "instance", "n_forms": "form", "n_articles": "iri"}
    partial_sketches = (
        typed_links.withColumn("group", _merge_group())
        .groupBy("cls", "group")
        .agg(
            count("*").alias("n_links"),
            *(
                hll_sketch_agg(column, _HLL_PRECISION).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    merged = partial_sketches.rollup("cls").agg(
        F.sum("n_links").alias("n_links"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ),
    )
    return merged.filter(col("n_links") > 0).fillna("All", ["cls"])


def find_frequent_targets(
    page_links: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return ``(target, n_links, n_total)`` for every target with at least a ``min_support`` fraction of all links.

    Counts are accurate to ``tolerance`` times the total, and no target below ``min_support - tolerance`` is reported.
    """
    n_counters = int(_FREQUENT_ITEMS_ERROR / (tolerance / 2))
    threshold = min_support - tolerance / 2
    partial_sketches = (
        page_links.withColumn("group", _merge_group())
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(target, {n_counters})").alias("sketch"),
            count("*").alias("n"),
        )
    )
    # Without a grouping key, empty partitions would emit an untyped sketch, which fails to merge.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_k = expr(
        f"approx_top_k_estimate(sketch, {int(1 / (min_support - tolerance)) + 1})"
    )
    estimates = merged.select(inline(top_k).alias("target", "n_links"), "n_total")
    return estimates.filter(col("n_links") >= threshold * col("n_total"))
