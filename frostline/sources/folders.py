"""Read folders of CSV files as blocks (see :mod:`frostline.operators.csv_blocks`)."""

import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from frostline import storage
from frostline.functions import (
    select_with_pushdown_barrier,
    csv_text,
    exprs,
    literal,
    names,
)
from frostline.functions.calendar import EPOCH
from frostline.operators.csv_blocks import parse_csv_texts
from frostline.operators.joins import join_dimension
from frostline.session import defaults
from frostline.sources.tables import MAX_BYTES_PER_BATCH

# Files up to this size are read whole by one task; larger files are split across tasks.
MAX_WHOLE_FILE_BYTES = 32 * 1024**2
LINES_PER_BLOCK = 10_000

# The text reader returns no rows for a file containing only a BOM, so files this small are never split.
_BOM_BYTES = 3

# Spark's default file open cost is 4 MB, so it starts a task for every few dozen KB-sized extracts.
_SMALL_FILE_CONF = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.files.maxPartitionBytes": "16m",
}

# Metadata provided by the file system. ``modified_at`` is in UTC.
FILE_METADATA_COLUMNS = ("file_name", "length", "modified_at")


def read_folder(
    spark: SparkSession,
    path: str,
    pattern: str = "*",
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the files in ``path`` that match ``pattern``, returning ``FILE_METADATA_COLUMNS`` and the block columns.

    ``path`` may also be a single file; if it does not exist, ``FileNotFoundError`` is raised. For
    zero-byte files, ``file_name`` is the only non-null metadata column.
    """
    whole_file_bytes = max(whole_file_bytes, _BOM_BYTES)
    scan_df = _scan_binary_files(spark, path, pattern)
    texts_df = _read_whole_files(scan_df, whole_file_bytes).unionByName(
        _find_empty_files(scan_df), allowMissingColumns=True
    )
    blocks_df = parse_csv_texts(texts_df).drop("csv_text")
    if has_larger_file(scan_df, whole_file_bytes):
        lines_df = _read_lines(
            spark, path, pattern, f"_metadata.file_size > {whole_file_bytes}"
        )
        blocks_df = blocks_df.unionByName(
            _group_into_blocks(
                lines_df, partial(storage.materialize, label="large-files")
            )
        )
    return blocks_df


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which scans pack up to about 1,000 files per task. Explicit session settings take precedence."""
    return defaults(spark, _SMALL_FILE_CONF)


def read_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and block columns of zero-byte files, which streaming sources never emit."""
    return parse_csv_texts(
        _find_empty_files(_scan_binary_files(spark, path, "*"))
    ).drop("csv_text")


def has_larger_file(scan_df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the scan includes a file larger than ``threshold_bytes``. Smaller files are not opened."""
    return not scan_df.filter(f"_metadata.file_size > {threshold_bytes}").isEmpty()


def stream_folder(
    spark: SparkSession,
    path: str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream new files from a folder. Process each micro-batch with :func:`summarize_file_batch`."""
    whole_file_bytes = max(whole_file_bytes, _BOM_BYTES)
    path_depth = len(re.findall("/+", storage.resolve_path(spark, path) + "/"))
    scan_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxBytesPerTrigger", bytes_per_batch)
        # Without this, a bracket in one file name makes Spark read all other files in the batch twice.
        .option("recursiveFileLookup", True)
        .load(path)
        .filter(f"regexp_count(_metadata.file_path, '/+') = {path_depth}")
    )
    large_files_df = scan_df.filter(f"length > {whole_file_bytes}").selectExpr(
        *_file_metadata_exprs(), "true AS is_large"
    )
    return _read_whole_files(scan_df, whole_file_bytes).unionByName(
        large_files_df, allowMissingColumns=True
    )


def summarize_file_batch(
    batch_df: DataFrame,
    path: str,
    summarize: Callable[[DataFrame], DataFrame],
    materialize: storage.Materializer,
) -> DataFrame:
    """Apply ``summarize`` to the blocks of a :func:`stream_folder` micro-batch and materialize the result.

    ``summarize`` must return a row for every file and pass through any extra columns on the blocks.
    """
    summary_df = materialize(summarize(parse_csv_texts(batch_df).drop("csv_text")))
    # Large files arrive as metadata only. The batch byte limit bounds their number, so collecting is safe.
    large_file_literals = [
        literal(row.file_name)
        for row in summary_df.filter("is_large").select("file_name").collect()
    ]
    summary_df = summary_df.filter("is_large IS NULL").drop("is_large")
    if not large_file_literals:
        return summary_df
    lines_df = _read_lines(
        batch_df.sparkSession,
        path,
        "*",
        f"{_decode_file_name_expr('_metadata.file_name')} IN ({', '.join(large_file_literals)})",
    )
    return summary_df.unionByName(
        materialize(summarize(_group_into_blocks(lines_df, materialize)))
    )


def _scan_binary_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is nothing at {path}")
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)


def _decode_file_name_expr(encoded_name: str) -> str:
    """Return a SQL expression that decodes a file name from the percent-encoded last segment of its URI."""
    return names.unescape_file_name(
        f"coalesce(try_url_decode(replace({encoded_name}, '+', '%2B')), {encoded_name})"
    )


def _file_metadata_exprs() -> list[str]:
    modified_at_expr = f"{EPOCH} + unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND AS modified_at"
    return [
        f"{_decode_file_name_expr('_metadata.file_name')} AS file_name",
        "_metadata.file_size AS length",
        modified_at_expr,
    ]


def _read_whole_files(scan_df: DataFrame, whole_file_bytes: int) -> DataFrame:
    # The length filter is pushed down to the source, so larger files are never opened.
    return scan_df.filter(f"length <= {whole_file_bytes}").selectExpr(
        select_with_pushdown_barrier(*_file_metadata_exprs()),
        "string(content) csv_text",
    )


def _find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but skips when scanning. The file listing stays in the JVM."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    file_uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    listed_files = spark._jsparkSession.createDataset(
        file_uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    listed_files = DataFrame(listed_files.toDF(), spark).selectExpr(
        "substring_index(value, '/', -1) AS name"
    )
    unscanned_df = listed_files.join(
        scan_df.selectExpr("_metadata.file_name AS name"), "name", "left_anti"
    )
    return unscanned_df.selectExpr(
        select_with_pushdown_barrier(f"{_decode_file_name_expr('name')} AS file_name"),
        "'' AS csv_text",
    )


def _read_lines(
    spark: SparkSession, path: str, pattern: str, file_filter: str
) -> DataFrame:
    """Read files line by line in splits. ``file_filter``, a SQL predicate on file metadata, prunes whole files."""
    return (
        spark.read.text(path, lineSep="\n", pathGlobFilter=pattern)
        .filter(file_filter)
        .select("_metadata", "value")
    )


def _group_into_blocks(
    lines_df: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Group the lines of large files into bounded blocks that share their file's header and state."""

    def strip_trailing_cr(line: str) -> str:
        return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"

    def drop_blank_lines(lines: str) -> str:
        return f"filter({lines}, line -> trim(line) != '')"

    block_key = ["file_name", "split", "block"]
    sorted_lines_agg = "sort_array(collect_list((position, value))).value AS raw"
    body_expr = (
        f"transform(slice(raw, 1, size(raw) - 1), line -> {strip_trailing_cr('line')})"
    )
    raw_blocks_df = materialize(
        lines_df.selectExpr("*", "monotonically_increasing_id() AS position")
        .groupBy("_metadata", *exprs(f"position div {LINES_PER_BLOCK} AS block"))
        .agg(*exprs(sorted_lines_agg, "sum(octet_length(value) + 1) AS bytes"))
        .selectExpr(
            *_file_metadata_exprs(),
            "_metadata.file_block_start AS split",
            "block",
            "bytes",
            f"{drop_blank_lines(body_expr)} AS body",
            "element_at(raw, -1) AS tail",
        )
        .selectExpr("*", "size(body) AS body_lines", "get(body, 0) AS opening_line")
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY split, block)"
    # CR is a line terminator only before LF. The byte count, with or without a BOM, shows if the final LF is missing.
    is_unterminated = f"lead(block) {file_window} IS NULL AND length + 1 - sum(bytes) {file_window} IN (0, {_BOM_BYTES})"
    block_index_df = (
        raw_blocks_df.selectExpr(
            "*",
            f"if({is_unterminated}, tail, {strip_trailing_cr('tail')}) AS last_line",
        )
        .selectExpr("*", f"{drop_blank_lines('array(last_line)')} AS closing")
        .selectExpr("*", "body_lines + size(closing) AS line_count")
        .selectExpr(
            *block_key,
            "closing",
            "line_count",
            f"sum(line_count) {file_window} - line_count AS lines_before",
            f"first(coalesce(opening_line, get(closing, 0)), true) {file_window} AS header_line",
        )
        .selectExpr(
            "* EXCEPT (header_line)",
            f"{csv_text.parse_header('header_line')} AS header",
        )
    )
    blocks_df = raw_blocks_df.join(block_index_df, block_key).selectExpr(
        "*", "concat(body, closing) AS content"
    )
    state_agg = f"""
        CASE WHEN count(header) = 0 THEN 'empty'
             WHEN bool_or({csv_text.is_malformed("content", "header")}) THEN 'broken'
             ELSE 'sound' END AS state"""
    file_states_df = materialize(blocks_df.groupBy("file_name").agg(*exprs(state_agg)))
    return join_dimension(blocks_df, file_states_df, ["file_name"]).selectExpr(
        *FILE_METADATA_COLUMNS,
        "state",
        "header",
        "if(state = 'sound', slice(content, if(lines_before = 0, 2, 1), line_count), array()) AS lines",
        "greatest(lines_before, 1) AS first_line_no",
    )
