"""Sort-based exact deduplication, using only built-in Spark functions.

Normalised texts are range-partitioned using bounds drawn from a sample. Each range is sorted by full
content, spilling to disk as needed, and every text is compared in full with the previous one, so equality
never relies on a hash. The range key is salted, so a heavily duplicated text spans several ranges.
Runs of duplicates that touch a range boundary are then sorted and merged in a second pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline import storage
from frostline.llm.corpus import DOC_KEY, DOC_KEY_EXPRS, Corpus
from frostline.operators.joins import get_shuffle_partitions

SAMPLES_PER_RANGE = 20

# Limits the size of the collected sample and of the broadcast boundary corrections.
MAX_RANGES = 100_000

# Range keys are kept short: a text prefix, a truncated digest, then a salt that distinguishes duplicates.
_PREFIX_BYTES = 24
_TEXT_KEY_BYTES = _PREFIX_BYTES + 8


def find_duplicate_groups(
    documents: DataFrame, n_ranges: int | None = None
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``documents``.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty.
    Each group keeps the row with the most code points, breaking ties by smallest id, nulls last.
    Exactly one row per group is marked ``kept``, even among identical rows. ``n_ranges`` does not
    affect the result, and by default is derived from the session's shuffle partition count.
    """
    return _mark_duplicates(documents, n_ranges).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` that :func:`find_duplicate_groups` marks as ``kept``."""
    corpus = Corpus(documents)
    kept_keys = _mark_duplicates(documents, None).filter("kept").select(*DOC_KEY)
    return corpus.once_each(corpus.rows_with(kept_keys, how="left_semi")).select(
        "row.*"
    )


def _mark_duplicates(documents: DataFrame, n_ranges: int | None) -> DataFrame:
    range_bounds = _sample_range_bounds(
        documents, min(n_ranges or 4 * get_shuffle_partitions(documents), MAX_RANGES)
    )
    ranged_df = _normalise_documents(documents).withColumn(
        "range", _range_partition_id(F.col("key"), range_bounds)
    )
    boundary_keys = _binary_array_literal(
        [bound[:_TEXT_KEY_BYTES] for bound in range_bounds]
    )
    text_key = F.substring("key", 1, _TEXT_KEY_BYTES)
    on_boundary = text_key.eqNullSafe(
        F.get(boundary_keys, F.col("range") - 1)
    ) | text_key.eqNullSafe(F.get(boundary_keys, "range"))
    runs = _group_adjacent_duplicates(
        ranged_df.withColumn("on_edge", on_boundary).drop("key"),
        "range",
        F.lit(1),
        F.col("on_edge"),
    )
    runs = storage.materialize(runs, "duplicates")

    # At most two runs per range touch a boundary, and only their first rows retain the content.
    boundary_runs = runs.filter("on_edge AND kept").withColumnsRenamed(
        {"run": "part", "group_size": "part_size"}
    )
    merged_runs = _group_adjacent_duplicates(
        boundary_runs, "text_sha256", F.col("part_size"), F.lit(False)
    )
    corrections = merged_runs.selectExpr(
        "range", "part AS run", "struct(keep_id, group_size, kept) AS whole"
    )
    return runs.join(F.broadcast(corrections), ["range", "run"], "left").selectExpr(
        *DOC_KEY,
        "doc_id",
        "IF(on_edge, whole.keep_id, keep_id) AS keep_id",
        "IF(on_edge, whole.group_size, group_size) AS group_size",
        "kept AND (NOT on_edge OR whole.kept) AS kept",
        "text_sha256",
    )


def _normalise_documents(documents: DataFrame) -> DataFrame:
    content_expr = "coalesce(text, '')"
    for whitespace_code in (32, 9, 10, 11, 12, 13):
        content_expr = f"replace({content_expr}, chr({whitespace_code}), '')"
    salt_expr = "unhex(lpad(hex(xxhash64(doc_id, spark_partition_id())), 16, '0'))"
    key_expr = f"concat(rpad(content, {_PREFIX_BYTES}, X'00'), unhex(left(text_sha256, 16)), {salt_expr})"
    return (
        documents.selectExpr(
            *DOC_KEY_EXPRS,
            "doc_id",
            "ifnull(length(text), 0) AS n_points",
            f"{content_expr} AS content",
        )
        .withColumn("content", F.col("content").cast("binary"))
        .selectExpr("*", "sha2(content, 256) AS text_sha256")
        .selectExpr("*", f"{key_expr} AS key")
    )


def _sample_range_bounds(documents: DataFrame, n_ranges: int) -> list[bytes]:
    sample_size = n_ranges * SAMPLES_PER_RANGE
    sample_df = documents.select("doc_id", "text").sample(
        min(1.0, sample_size / max(documents.count(), 1)), seed=0
    )
    sorted_keys = _normalise_documents(sample_df).selectExpr(
        "sort_array(collect_list(key)) AS keys"
    )
    bounds_expr = f"filter(keys, (key, place) -> (place + 1) % (size(keys) div {n_ranges} + 1) = 0)"
    return [bytes(key) for key in sorted_keys.selectExpr(bounds_expr).first()[0]]


def _range_partition_id(key: Column, range_bounds: list[bytes]) -> Column:
    """Return the number of range bounds less than or equal to ``key``, using binary search."""
    bounds_array = _binary_array_literal(range_bounds)
    steps = F.lit([1 << bit for bit in range(len(range_bounds).bit_length(), -1, -1)])

    def search_step(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), search_step)


def _binary_array_literal(values: list[bytes]) -> Column:
    return F.expr(
        "array(" + ", ".join(f"X'{value.hex()}'" for value in values) + ")"
    ).cast("array<binary>")


def _group_adjacent_duplicates(
    df: DataFrame, partition_col: str, weight: Column, keep_content: Column
) -> DataFrame:
    """Sort each partition of ``df`` by content, preferred row first, and number the runs of adjacent duplicates.

    Each row gets its run's ``keep_id`` and total ``weight`` (as ``group_size``). The content is set to null
    right after the comparison, except on the first row of a run when ``keep_content`` is true.
    """
    content_window = Window.partitionBy(partition_col).orderBy(
        "content", F.desc("n_points"), *DOC_KEY
    )
    cumulative_window = (
        Window.partitionBy(partition_col)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy(partition_col, "run")
    is_run_start = ~F.lag("content").over(content_window).eqNullSafe(F.col("content"))
    return (
        df.withColumns(
            {"kept": is_run_start, "place": F.row_number().over(content_window)}
        )
        .withColumn("content", F.when(F.col("kept") & keep_content, F.col("content")))
        .withColumn("run", F.count_if("kept").over(cumulative_window))
        .withColumns(
            {
                "keep_id": F.max(F.when(F.col("kept"), F.col("doc_id"))).over(
                    run_window
                ),
                "group_size": F.sum(weight).over(run_window),
            }
        )
        .drop("place")
    )
