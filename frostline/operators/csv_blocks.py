"""Validate CSV documents with varying schemas and extract their values by column name.

A *block* is a row that holds consecutive data lines of one document, with these columns:

``state``
    The validation status of the whole document: ``empty`` (no header), ``broken`` (an unclosed quote,
    or a line with more fields than the header) or ``sound`` (well-formed).
``header``
    The document's column names.
``lines``
    The data lines; empty unless the document is well-formed.
``first_line_no``
    The 1-based number of the block's first line among the document's data lines.

A document that fits in a row is a single block, so it is validated and parsed without a shuffle.
Only very large files span multiple blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from frostline.functions import select_with_pushdown_barrier, csv_text, exprs

BLOCK_COLUMNS = ("state", "header", "lines", "first_line_no")


class CsvColumn(NamedTuple):
    """A column's header aliases, in order of preference, and the function that builds its cast expression."""

    aliases: tuple[str, ...]
    read: Callable[[str], str] = csv_text.as_text


def parse_csv_texts(df: DataFrame, column: str = "csv_text") -> DataFrame:
    """Add the block columns to rows that hold a whole CSV document in ``column``."""
    state_expr = f"""
        CASE WHEN header IS NULL THEN 'empty'
             WHEN {csv_text.is_malformed("content", "header")} THEN 'broken'
             ELSE 'sound' END"""
    lines_expr = "if(state = 'sound', slice(content, 2, size(content)), array())"
    return (
        df.selectExpr("*", f"{csv_text.split_nonblank_lines(column)} AS content")
        .selectExpr("*", f"{csv_text.parse_header('get(content, 0)')} AS header")
        .selectExpr("*", f"{state_expr} AS state")
        .selectExpr(
            *df.columns,
            select_with_pushdown_barrier(
                "state", "header", f"{lines_expr} AS lines", "1L AS first_line_no"
            ),
        )
    )


def extract_raw_values(
    blocks: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, CsvColumn],
    keep_empty: bool = False,
    others: str | None = None,
) -> DataFrame:
    """Return one row per data line: ``keys``, ``line_no``, ``line`` and each of ``columns`` as an unquoted string.

    With ``keep_empty``, a block without lines yields one row of nulls, so its document is not dropped.
    ``others`` names an extra map column from each remaining header name to its value (null if missing).
    """
    index_exprs = {
        f"{name}_index": csv_text.column_index("header", spec.aliases)
        for name, spec in columns.items()
    }
    value_exprs = [
        f"{csv_text.unquote(f'get(fields, {name}_index)')} AS {name}"
        for name in columns
    ]
    if others:
        resolved_aliases = ", ".join(
            csv_text.resolve_alias("header", spec.aliases) for spec in columns.values()
        )
        index_lambda = "name -> struct(name AS name, int(array_position(header, name)) - 1 AS index)"
        index_exprs["other_indexes"] = (
            f"transform(array_except(header, array({resolved_aliases})), {index_lambda})"
        )
        entry_lambda = f"other -> (other.name, {csv_text.as_text(csv_text.unquote('get(fields, other.index)'))})"
        value_exprs.append(
            f"map_from_entries(transform(other_indexes, {entry_lambda})) AS {others}"
        )
    indexed_df = blocks.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in index_exprs.items())
    )
    return _explode_lines(indexed_df, [*keys, *index_exprs], keep_empty).selectExpr(
        *keys, "line_no", "line", *value_exprs
    )


def extract_typed_values(
    blocks: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, CsvColumn],
    keep_empty: bool = False,
    others: str | None = None,
) -> DataFrame:
    """Like :func:`extract_raw_values`, but cast each column to its type.

    Missing values, unparseable values and absent columns become null; the row is kept.
    """
    typed_exprs = [f"{spec.read(name)} AS {name}" for name, spec in columns.items()] + (
        [others] if others else []
    )
    return extract_raw_values(blocks, keys, columns, keep_empty, others).selectExpr(
        *keys, "line_no", select_with_pushdown_barrier(*typed_exprs)
    )


def count_missing_values(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count missing values per document and header column, omitting columns that have none.

    Returns ``keys``, ``column_name``, ``null_count`` and the document's ``record_count``.
    """
    cells_df = _explode_lines(blocks, [*keys, "header"]).selectExpr(
        "*", "posexplode(header) AS (position, name)"
    )
    is_missing = f"""
        {csv_text.is_missing(csv_text.unquote("get(fields, position)"))}
        AND array_position(header, name) = position + 1"""
    # Also keep the first cell of every line, so that lines are counted in the same pass.
    counts_df = (
        cells_df.selectExpr(*keys, "position", "name", f"{is_missing} AS missing")
        .filter("position = 0 OR missing")
        .groupBy(*keys, "position", "name")
        .agg(*exprs("count_if(missing) AS null_count", "count(*) AS cells"))
    )
    null_counts_expr = "collect_list(if(null_count > 0, struct(name AS column_name, null_count), NULL))"
    return (
        counts_df.groupBy(*keys)
        .agg(*exprs(f"{null_counts_expr} AS columns", "max(cells) AS record_count"))
        .selectExpr(*keys, "inline(columns)", "record_count")
    )


def _explode_lines(
    blocks: DataFrame, keys: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return blocks.selectExpr(
        *keys, "first_line_no", f"{explode_fn}(lines) AS (offset, line)"
    ).selectExpr(
        *keys,
        "first_line_no + offset AS line_no",
        "line",
        f"{csv_text.split_fields('line')} AS fields",
    )
