"""Skew-resistant joins and random ordering, for data where one key holds a large share of the rows.

Only the hottest keys are salted. Their hashes are inlined in the query plan, up to ``MAX_HOT_KEYS`` of them;
any other key accounts for less than ``1 / MAX_HOT_KEYS`` of the work. The hot key list affects only how
rows are partitioned, never which rows are returned.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from frostline.functions import exprs
from frostline.llm.prefix_sums import compute_range_offsets, with_prefix_sum
from frostline.operators.joins import get_shuffle_partitions
from frostline.storage import Materializer

MAX_HOT_KEYS = 4096

# Keys with at most this many rows are not worth salting.
ROWS_PER_SALT = 256


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count of each key in a ``load`` column."""
    return df.groupBy(*keys).agg(F.count("*").alias("load"))


def skew_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    key_counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``fact_df`` to ``dim_df``, which has few rows per key. ``how`` is ``inner`` or a left join variant.

    The ``load`` column of ``key_counts`` (default: ``dim_df``) gives the number of fact rows per key. Fact rows
    with a hot key are salted by hashing the SQL ``salt_expr``, and its dimension rows are replicated per salt.
    """
    hot_keys = _collect_hot_keys(
        dim_df if key_counts is None else key_counts, keys, "load"
    )
    if not hot_keys:
        return fact_df.join(dim_df, list(keys), how)
    n_salts = _salt_count(hot_keys, keys, "load", get_shuffle_partitions(fact_df))
    salted_df = fact_df.withColumn("_slice", _hash_salt(salt_expr, n_salts))
    return salted_df.join(
        dim_df.withColumn("_slice", _explode_salts(n_salts)), [*keys, "_slice"], how
    ).drop("_slice")


def tiled_self_join(
    df: DataFrame, key: str, probe_filter: str, condition: str
) -> DataFrame:
    """Self-join ``df`` on ``key``, pairing rows that match the SQL ``probe_filter`` (struct ``a``) with all rows (``b``).

    Only pairs that satisfy the SQL ``condition`` are returned. The cross product of a hot key is split into tiles
    that run in different tasks. ``df`` needs a ``serial`` column and is read several times, so materialize it first.
    """
    key_counts = df.groupBy(key).agg(
        *exprs(f"count_if({probe_filter}) AS n_probes", "count(*) AS load")
    )
    hot_keys = _collect_hot_keys(
        key_counts, [key], "double(n_probes + 1) * load", "n_probes"
    )
    n_tile_rows, n_tile_cols = (
        _salt_count(hot_keys, [key], count_col, get_shuffle_partitions(df))
        for count_col in ("n_probes", "load")
    )
    left = df.filter(probe_filter).select(
        key,
        F.struct("*").alias("a"),
        _hash_salt("serial", n_tile_rows).alias("_row"),
        _explode_salts(n_tile_cols).alias("_column"),
    )
    right = df.select(
        key,
        F.struct("*").alias("b"),
        _explode_salts(n_tile_rows).alias("_row"),
        _hash_salt("serial", n_tile_cols).alias("_column"),
    )
    return left.join(right, [key, "_row", "_column"]).filter(condition).select("a", "b")


def join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes`` to materialized ``pairs`` of serials ``a`` and ``b``, as columns ``a_...`` and ``b_...``."""
    joined = pairs
    for side, other_side in (("a", "b"), ("b", "a")):
        prefixed = attributes.toDF(
            *(
                side if name == "serial" else f"{side}_{name}"
                for name in attributes.columns
            )
        )
        joined = skew_join(
            joined, prefixed, [side], other_side, count_rows_per_key(pairs, [side])
        )
    return joined


def with_surrogate_key(df: DataFrame, materialize: Materializer) -> DataFrame:
    """Add a unique ``serial`` to each row and materialize the result, so the ids are stable across retries."""
    return materialize(df.withColumn("serial", F.monotonically_increasing_id()))


def with_sampling_key(
    df: DataFrame, identity_expr: str, seed: int, materialize: Materializer
) -> DataFrame:
    """Materialize ``df`` and add ``lot``, a uniform non-negative long hashed from the SQL ``identity_expr``.

    When hundreds of rows share an identity, they are numbered and the row number is hashed in too, so they
    are distributed like any other rows. The result does not depend on how the input is partitioned.
    """
    keyed_df = with_surrogate_key(
        df.withColumn("lot", F.expr(f"xxhash64({seed}L, {identity_expr})")), materialize
    )
    if hot_keys := _collect_hot_keys(
        count_rows_per_key(keyed_df, ["lot"]), ["lot"], "load"
    ):
        is_hot = _key_hash_in(["lot"], [row.key for row in hot_keys])
        hot_df = keyed_df.filter(is_hot).withColumn("range", F.shiftright("serial", 16))
        hot_df = with_prefix_sum(
            hot_df,
            compute_range_offsets(hot_df, ["lot"], F.lit(1)),
            ["lot"],
            ["serial"],
            F.lit(1),
        )
        rehashed_df = hot_df.withColumn("lot", F.xxhash64("lot", "before")).drop(
            "before"
        )
        keyed_df = keyed_df.filter(~is_hot).unionByName(rehashed_df)
    return keyed_df.withColumn("lot", F.shiftrightunsigned("lot", 1)).drop("serial")


def _collect_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], cost_expr: str, *count_cols: str
) -> list[Row]:
    """Collect the hashed ``key``, ``load`` and ``count_cols`` of the keys with the highest ``cost_expr``."""
    candidates = key_counts.filter(f"load > {ROWS_PER_SALT}").selectExpr(
        f"xxhash64({', '.join(keys)}) AS key", "load", *count_cols
    )
    return (
        candidates.orderBy(F.expr(cost_expr).desc(), "key")
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def _key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    return F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _salt_count(
    hot_keys: Sequence[Row], keys: Sequence[str], count_col: str, n_partitions: int
) -> Column:
    """Return the number of salts for a row's key. It is a power of two, so a few set lookups cover all hot keys."""
    hashes_by_salt_count = defaultdict(list)
    for row in hot_keys:
        hashes_by_salt_count[
            1 << min(row[count_col] // ROWS_PER_SALT, 2 * n_partitions).bit_length()
        ].append(row.key)
    return F.coalesce(
        *(
            F.when(_key_hash_in(keys, hashes), n_salts)
            for n_salts, hashes in hashes_by_salt_count.items()
        ),
        F.lit(1),
    )


def _hash_salt(salt_expr: str, n_salts: Column) -> Column:
    return F.pmod(F.expr(f"xxhash64({salt_expr})"), n_salts).cast("int")


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))
