"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

MAX_SALTS = 64

# Sorting and grouping this many narrow rows takes a few hundred MB.
ROWS_PER_TASK = 1_000_000

# The filter is serialized with every task, so its key list must stay short.
KEYS_PER_FILTER = 1000


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a smaller ``dimension``; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The dimension is broadcast if its size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise the join is salted: each key's fact rows are distributed across several salts and the
    dimension is replicated once per salt. By default the number of salts is roughly the ratio of
    fact size to dimension size. Adaptive query execution (AQE) may split a salted partition further.

    Sizes are optimizer estimates. They start from file sizes and assume that filters and aggregates
    drop no rows, so they tend to be too high. If the dimension is far smaller than its source, either
    materialize it first or pass ``salts``. Streaming DataFrames have no size estimate and also need ``salts``.
    For ``salt_by``, see :func:`salted_join`.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    if salts is None:
        salts = min(
            max(
                estimate_size_bytes(facts) // max(estimate_size_bytes(dimension), 1), 2
            ),
            MAX_SALTS,
        )
    return salted_join(facts, dimension, keys, salts, how, salt_by)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salts: int,
    how: str = "inner",
    salt_by: str | None = None,
) -> DataFrame:
    """Shuffle-join on ``keys`` and a salt. The salt is a hash, so it is deterministic across task retries.

    ``salt_by`` is the SQL expression to hash. It defaults to all atomic-typed columns, which prevents pruning them.
    """
    atomic_cols = ", ".join(
        f"`{field.name}`"
        for field in facts.schema
        if isinstance(field.dataType, AtomicType)
    )
    salted_df = facts.selectExpr(
        "*", f"int(pmod(xxhash64({salt_by or atomic_cols}), {salts})) AS _salt"
    )
    replicated_df = dimension.selectExpr(
        "*", f"explode(sequence(0, {salts - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def push_down_key_filter(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Before an inner join, filter ``facts`` to the ``key`` values of a materialized ``dimension``, if there are few.

    Unlike the join, the filter is pushed down to the Parquet scan, which skips non-matching row groups and pages.
    An empty dimension needs no filter, since AQE eliminates the join.
    """
    values = [
        row[key] for row in dimension.select(key).distinct().take(KEYS_PER_FILTER + 1)
    ]
    return (
        facts.filter(F.col(key).isin(values))
        if 0 < len(values) <= KEYS_PER_FILTER
        else facts
    )


def cross_join(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``facts`` and ``dimension``, for the few outputs that require one.

    The dimension is broadcast if it passes the size check of :func:`join_dimension`. Otherwise both sides are
    hashed into buckets, and the bucket pairs are distributed across the cluster.
    """
    if fits_broadcast(dimension):
        return facts.crossJoin(F.broadcast(dimension))
    num_buckets = 2 * math.isqrt(get_shuffle_partitions(facts))

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucket_expr = f"int(pmod(xxhash64(*), {num_buckets})) AS {bucket_col}"
        replicated_df = df.selectExpr(
            "*",
            bucket_expr,
            f"explode(sequence(0, {num_buckets - 1})) AS {replica_col}",
        )
        return replicated_df.repartition(
            get_shuffle_partitions(facts), "_row", "_column"
        )

    join_keys = ["_row", "_column"]
    return (
        bucket_and_replicate(facts, *join_keys)
        .join(bucket_and_replicate(dimension, *reversed(join_keys)), join_keys)
        .drop(*join_keys)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the session's broadcast threshold."""
    return (
        _get_plan_size_bytes(_get_optimized_plan(df))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` prevents AQE from coalescing partitions that are small in
    bytes but expensive to compute.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, num_rows: int) -> int:
    """Return a partition count for ``num_rows`` rows that uses every core, with at most about ``ROWS_PER_TASK`` each.

    AQE sizes partitions by compressed bytes, but narrow rows take roughly 30 times as much space in memory.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / ROWS_PER_TASK),
    )


def get_advisory_partition_bytes(df: DataFrame) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    spark = df.sparkSession
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, capped at the total source size because joins inflate it."""
    plan = _get_optimized_plan(df)
    leaves = plan.collectLeaves()
    return min(
        _get_plan_size_bytes(plan),
        sum(
            _get_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size())
        ),
    )


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
