"""Distributed prefix sums and ranks for tables or groups too large for one task. Uses only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.storage import ScratchSpace


def compute_range_offsets(
    df: DataFrame, group_by: Sequence[str], value: Column
) -> DataFrame:
    """Return the ``offset`` of each ``range`` in each group: the sum of ``value`` over the group's preceding ranges."""
    totals = df.groupBy(*group_by, "range").agg(F.sum(value).alias("total"))
    window = (
        Window.partitionBy(*group_by)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return totals.select(
        *group_by,
        "range",
        (F.sum("total").over(window) - F.col("total")).alias("offset")
    )


def with_prefix_sum(
    df: DataFrame,
    offsets: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group, ordered by ``order_by``.

    ``df`` must have a ``range`` column that is non-decreasing in that order. ``offsets`` is the result of
    :func:`compute_range_offsets`, plus any other columns to attach. No task sorts more than one range at a time.
    """
    window = (
        Window.partitionBy(*group_by, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("offset") + F.sum(value).over(window) - value
    return (
        df.join(offsets, [*group_by, "range"])
        .withColumn("before", prefix_sum)
        .drop("range", "offset")
    )


def with_rank(
    df: DataFrame, order_by: Sequence[str | Column], scratch: ScratchSpace
) -> DataFrame:
    """Add ``rank``, the 1-based row number when ordered by ``order_by``. ``df`` is read twice."""
    partitioned = scratch.store(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    indexed = with_prefix_sum(
        partitioned,
        compute_range_offsets(partitioned, [], F.lit(1)),
        [],
        order_by,
        F.lit(1),
    )
    return indexed.withColumn("rank", F.col("before") + 1).drop("before")
