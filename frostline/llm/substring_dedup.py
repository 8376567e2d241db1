"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A corpus has too many suffixes to shuffle, so the suffix array is built in independent blocks.
Each *window*, the first ``min_bytes`` of a suffix, has an *anchor*: its minimizer, the smallest hash
of a shorter substring inside it. Equal windows have equal anchors, so a suffix can only match others
with the same anchor, and has no match if its anchor is unique. Consecutive windows usually share an
anchor, so they are shuffled to its block together as one short *segment* of text. Within a block the
suffixes are sorted, and a window is a duplicate if its longest previous factor is at least ``min_bytes``.
Hashes are used only for partitioning; every match is found by comparing bytes.

An anchor with too many segments for one block is salted across several. The first occurrences in each
of those blocks are then compared in another pass, using longer, more selective anchors.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline import storage
from frostline.llm import skew
from frostline.llm.batches import (
    sliding_uint64_view,
    lengths_to_offsets,
    pack_bytes,
    rebatch,
    slice_by_bytes,
    concat_ranges,
    unpack_bytes,
)
from frostline.llm.corpus import DOC_KEY, Corpus, replace_text
from frostline.llm.hashing import GOLDEN_GAMMA
from frostline.llm.spans import merge_spans_with_gaps
from frostline.llm.suffix_arrays import longest_previous_factors

MIN_BYTES = 100
SEGMENTS_PER_BLOCK = 4096

# Anchors are computed for this many windows at a time, so the working set fits in the CPU cache.
_SCAN_CHUNK_SIZE = 1 << 15

# A piece is a byte range of a document that starts at offset ``base``. In the first pass it is the whole text.
_PIECE_KEY = [*DOC_KEY, "base"]


def find_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_segments: int = SEGMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` for every row of ``documents``.

    Texts are compared as UTF-8 bytes. A byte is removed if it lies in a substring of ``min_bytes`` that
    also starts earlier: in a document with a smaller id, or at a lower offset in the same one, overlaps
    included. Substrings never cross document boundaries, and are matched against the original input.
    ``spans`` are the maximal removed ranges (``start``, exclusive ``end``), and ``kept`` is the remaining
    bytes as one binary value.

    Null texts and null or duplicate ids are handled as described in :class:`~frostline.llm.corpus.Corpus`:
    a row that appears twice is not a duplicate of itself. ``block_segments`` does not affect the result.
    """
    return _split_on_duplicate_spans(
        documents, "doc_id, text", min_bytes, block_segments
    ).selectExpr(
        "row.doc_id",
        "bigint(length(content)) AS n_bytes",
        "spans",
        "binary(array_join(cast(gaps AS array<string>), '')) AS kept",
    )


def remove_duplicate_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans`, and any multi-byte character split by a span boundary."""
    valid_gap_expr = r"coalesce(try_validate_utf8(string(gap)), btrim(make_valid_utf8(string(gap)), '�'))"
    text_expr = f"IF(size(spans) = 0, row.text, array_join(transform(gaps, gap -> {valid_gap_expr}), ''))"
    return replace_text(
        _split_on_duplicate_spans(documents, "*", min_bytes, SEGMENTS_PER_BLOCK),
        F.expr(text_expr),
    )


def _split_on_duplicate_spans(
    documents: DataFrame, columns: str, window_bytes: int, block_segments: int
) -> DataFrame:
    if not 8 <= window_bytes <= 500 or not 4 <= block_segments <= SEGMENTS_PER_BLOCK:
        raise ValueError(
            f"Matches take 8 to 500 bytes, and blocks 4 to {SEGMENTS_PER_BLOCK} segments"
        )
    corpus = Corpus(documents)
    pieces = corpus.texts.selectExpr(*DOC_KEY, "0L AS base", "binary(text) AS content")
    anchor_lengths = itertools.chain(
        [max(8, window_bytes // 3), max(8, 4 * window_bytes // 5)],
        itertools.repeat(window_bytes),
    )
    with storage.ScratchSpace(documents.sparkSession, "repeats") as scratch:
        duplicates = None
        for pass_index, anchor_bytes in enumerate(anchor_lengths):
            segments = _bucket_candidate_segments(
                pieces, window_bytes, anchor_bytes, block_segments, pass_index, scratch
            )
            results = scratch.store(
                _resolve_segments(segments, window_bytes, block_segments)
            )
            new_duplicates, pieces = results.filter("content IS NULL"), results.filter(
                "content IS NOT NULL"
            ).drop("end")
            duplicates = (
                new_duplicates
                if duplicates is None
                else duplicates.unionByName(new_duplicates)
            )
            if not pieces.count():
                break
        spans = duplicates.groupBy(*DOC_KEY).agg(
            F.expr("collect_list(struct(base AS start, end)) AS spans")
        )
        spans = storage.materialize(spans, "repeated-spans")
    rows_with_spans = corpus.rows_with(spans, columns)
    content_expr = "binary(coalesce(row.text, '')) AS content"
    return merge_spans_with_gaps(
        rows_with_spans.selectExpr(
            "row", content_expr, "coalesce(spans, array()) AS spans"
        ),
        "content",
    )


def _bucket_candidate_segments(
    pieces: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    block_segments: int,
    pass_index: int,
    scratch: storage.ScratchSpace,
) -> DataFrame:
    """Extract the segments whose anchor occurs more than once, and assign each to a ``bucket`` of bounded size."""

    def extract_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["content"], 2 * 1024**2):
                piece_indices, columns = _split_anchor_runs(
                    *pack_bytes(batch["content"][row_slice]), window_bytes, anchor_bytes
                )
                yield pa.record_batch(
                    {
                        name: batch[name][row_slice].take(piece_indices)
                        for name in _PIECE_KEY
                    }
                    | columns
                )

    runs = pieces.mapInArrow(
        extract_anchor_runs,
        "id long, twin long, base long, start int, windows int, anchor long, n int",
    )
    repeated_anchors = scratch.store(
        runs.groupBy("anchor").agg(F.sum("n").alias("load")).filter("load > 1")
    )
    salt_expr = f"pmod(xxhash64(id, twin, base + start, {pass_index}), (load - 1) div {block_segments} + 1)"
    segment_expr = f"struct(start, windows, anchor ^ {salt_expr} AS bucket, load > {block_segments} AS dealt)"
    candidates = skew.skew_join(
        runs, repeated_anchors, ["anchor"], "id, twin, base + start"
    )
    candidates = scratch.store(
        candidates.groupBy(*_PIECE_KEY).agg(
            F.expr(f"collect_list({segment_expr}) AS segments")
        )
    )
    substrings_expr = f"transform(segments, segment -> substring(content, segment.start + 1, segment.windows + {window_bytes - 1}))"
    return (
        pieces.join(candidates, _PIECE_KEY)
        .selectExpr(*_PIECE_KEY, "segments", f"{substrings_expr} AS cut")
        .selectExpr(*_PIECE_KEY, "inline(arrays_zip(segments, cut))")
        .selectExpr(
            *DOC_KEY,
            "base + segments.start AS base",
            "cut AS content",
            "segments.bucket",
            "segments.dealt",
        )
    )


def _resolve_segments(
    segments: DataFrame, window_bytes: int, block_segments: int
) -> DataFrame:
    """Return the duplicate spans (with null ``content``) and the unresolved pieces that need another pass."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_segments, together="bucket"):
            block = (
                block.sort_by([(name, "ascending") for name in _PIECE_KEY])
                .combine_chunks()
                .to_batches()[0]
            )
            data, offsets = pack_bytes(block["content"])
            is_duplicate, is_first = _mark_duplicate_windows(
                data, offsets, window_bytes
            )
            is_unresolved = is_first & np.repeat(
                block["dealt"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            for mask, with_content in ((is_duplicate, False), (is_unresolved, True)):
                starts, stops = (
                    np.flatnonzero(np.diff(mask, prepend=False, append=False))
                    .reshape(-1, 2)
                    .T
                )
                segment_indices, lengths = (
                    np.searchsorted(offsets, starts, side="right") - 1,
                    stops - starts + window_bytes - 1,
                )
                bases = (
                    block["base"].to_numpy()[segment_indices]
                    + starts
                    - offsets[segment_indices]
                )
                content = pa.nulls(len(starts), pa.binary())
                if with_content:
                    content = unpack_bytes(
                        data[concat_ranges(starts, lengths)],
                        lengths_to_offsets(lengths),
                    )
                columns = {"base": bases, "end": bases + lengths, "content": content}
                yield pa.record_batch(
                    {name: block[name].take(segment_indices) for name in DOC_KEY}
                    | columns
                )

    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        resolve_partition, "id long, twin long, base long, end long, content binary"
    )


def _mark_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the start positions of duplicate windows and of first occurrences. Segments must be in corpus order.

    The suffix at the start of each segment is processed first. A factor longer than the window also resolves
    the following windows, so few suffixes of a duplicated segment are left to sort.
    """
    segment_starts = offsets[:-1]
    segment_ends = offsets[1:]
    n_resolved = np.maximum(
        longest_previous_factors(data, segment_starts, segment_ends, window_bytes)
        - window_bytes
        + 1,
        0,
    )
    n_unresolved = segment_ends - segment_starts - window_bytes + 1 - n_resolved
    starts = concat_ranges(segment_starts + n_resolved, n_unresolved)
    is_first = np.zeros(offsets[-1], bool)
    is_first[starts] = (
        longest_previous_factors(
            data, starts, np.repeat(segment_ends, n_unresolved), window_bytes
        )
        == 0
    )
    run_lengths = np.column_stack(
        [n_resolved + n_unresolved, np.full(len(segment_starts), window_bytes - 1)]
    )
    return (
        np.repeat(np.tile([True, False], len(segment_starts)), run_lengths.ravel())
        & ~is_first,
        is_first,
    )


def _split_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, dict]:
    """Split the windows of packed pieces into runs that share an anchor. Return each run's piece index and columns.

    ``n`` counts the positions in the run at which the anchor was selected. Periodic text has several,
    and only then can a run contain duplicates of its own windows.
    """
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, offsets[-1] - window_bytes + 1, _SCAN_CHUNK_SIZE):
        chunk_end = min(chunk_start + _SCAN_CHUNK_SIZE + window_bytes - 1, offsets[-1])
        change_points, hashes = _find_minimizers(
            data[chunk_start:chunk_end], window_bytes, anchor_bytes
        )
        starts.append(chunk_start + change_points)
        anchors.append(hashes)
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)

    # The scan ignores piece boundaries. Start a new run at each one, and drop the windows that cross it.
    splits = np.sort(np.concatenate([starts, offsets]), kind="stable")
    piece_indices = np.searchsorted(offsets[1:-1], splits[:-1], side="right")
    counts = (
        np.minimum(splits[1:], offsets[piece_indices + 1] - window_bytes + 1)
        - splits[:-1]
    )
    splits = splits[:-1][counts > 0]
    piece_indices = piece_indices[counts > 0]
    counts = counts[counts > 0]
    anchors = anchors[np.searchsorted(starts, splits, side="right") - 1]
    splits = splits - offsets[piece_indices]

    run_starts = np.ones(len(splits), bool)
    run_starts[1:] = (
        (np.diff(piece_indices) != 0)
        | (anchors[1:] != anchors[:-1])
        | (np.diff(splits // 64) != 0)
    )
    run_starts = np.flatnonzero(run_starts)
    run_bounds = np.append(run_starts, len(splits))
    return piece_indices[run_starts], {
        "start": splits[run_starts].astype(np.int32),
        "windows": np.diff(lengths_to_offsets(counts)[run_bounds]).astype(np.int32),
        "anchor": anchors[run_starts],
        "n": np.diff(run_bounds).astype(np.int32),
    }


def _find_minimizers(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows at which the minimizer (leftmost smallest hash) changes position, and its hash at each."""
    hashes = sliding_uint64_view(data) * GOLDEN_GAMMA
    hashes ^= hashes >> 29
    for shift in _doubling_shifts(8, anchor_bytes):
        hashes = (
            hashes[:-shift] * (GOLDEN_GAMMA + np.uint64(2 * shift)) + hashes[shift:]
        )
    position_mask = np.uint64(2 * _SCAN_CHUNK_SIZE - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, window_bytes - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    change_points = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
    return change_points, hashes[minimizers[change_points] & position_mask]


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that widen a sliding aggregate from ``width`` to ``target_width`` elements."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2
