"""Distributed running totals. Each task sorts one range of rows and adds the total of the preceding ranges.

Both running total functions expect a ``size`` column and add ``before``, the sum of ``size`` over all preceding rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from linkloom.operators.joins import get_shuffle_partitions
from linkloom.storage.scratch import materialize

_RANGES_PER_PARTITION = 8


def assign_sorted_ranges(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into roughly equal shuffle partitions and add the partition id as ``range``.

    The result is materialised because Spark recomputes the range boundaries for every job.
    """
    partitioned = df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *order)
    return materialize(partitioned.withColumn("range", spark_partition_id()))


def with_running_total(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a running total over the whole table. ``order`` must have no ties, but its leading columns may be constant."""
    return _prefix_sum_by_range(assign_sorted_ranges(df, order), [], order)


def with_group_running_total(
    df: DataFrame, group_column: str, progress: Column, order: Sequence[str]
) -> DataFrame:
    """Add a running total within each group.

    ``progress`` is bucketed into equal-width ranges, so it must be non-decreasing in ``order`` and evenly distributed.
    """
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return _prefix_sum_by_range(
        df.withColumn("range", floor(progress * num_ranges)), [group_column], order
    )


def _prefix_sum_by_range(
    df: DataFrame, group_columns: list[str], order: Sequence[Column | str]
) -> DataFrame:
    def sum_preceding(
        partition_by: list[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    keys = [*group_columns, "range"]
    range_totals = df.groupBy(*keys).agg(F.sum("size").alias("size"))
    offsets = range_totals.select(
        *keys, sum_preceding(group_columns, ["range"]).alias("offset")
    )
    return (
        df.join(offsets, keys)
        .withColumn("before", col("offset") + sum_preceding(keys, order))
        .drop("range", "offset")
    )
