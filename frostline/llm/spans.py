"""Cut spans out of a text or a binary value. Built-in functions only."""

from pyspark.sql import DataFrame


def merge_spans_with_gaps(frame: DataFrame, value: str) -> DataFrame:
    """Merge the ``spans`` of each row where they overlap or touch, and add ``gaps``, the rest of the column ``value``.

    A span has a ``start``, counting from 0, and an exclusive ``end``. There is one gap more than there are
    merged spans; the first and the last may be empty.
    """
    others = [name for name in frame.columns if name != "spans"]
    # With starts and ends sorted separately, spans are apart exactly where a start exceeds the end before it.
    merged = frame.selectExpr(
        *others, "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
    ).selectExpr(
        *others,
        "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)) AS opens",
        "filter(ends, (end, i) -> i = size(ends) - 1 OR get(starts, i + 1) > end) AS closes",
    )
    bounds = f"array_prepend(closes, 0L), array_append(opens, bigint(length({value})))"
    return merged.selectExpr(
        *others,
        "zip_with(opens, closes, (open, close) -> named_struct('start', open, 'end', close)) AS spans",
        f"zip_with({bounds}, (start, end) -> substring({value}, int(start + 1), int(end - start))) AS gaps",
    )
