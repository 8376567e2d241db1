"""Pack tokenized documents into training sequences by first-fit decreasing.

Documents are split into pieces no longer than a sequence and randomly partitioned into groups of bounded size.
Each group is packed independently, longest piece first, into the first sequence with enough capacity; a
tournament tree finds that sequence in logarithmic time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostline import storage
from frostline.functions import exprs
from frostline.llm import skew
from frostline.llm.batches import (
    lengths_to_offsets,
    pack_bytes,
    slice_by_bytes,
    concat_ranges,
    unpack_bytes,
)
from frostline.llm.tokens import get_max_token_id, create_encoder_factory

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1

# Larger groups lose a smaller fraction to padding in their last sequences; about 0.01% at this size.
PIECES_PER_GROUP = 10_000

_CHUNK_BYTES = 8 * 1024**2

# An item or a fragment of one: (item index, token offset within the item, token count).
BinItem = tuple[int, int, int]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    max_padding: float = 0.01,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` for every piece of every document.

    Each document is encoded as its token ids followed by ``eos_token_id``; null or empty text yields only that id.
    Every row is packed, including duplicates and rows with a null id, and each token belongs to exactly one
    piece. ``start`` is the piece's token offset in the document and ``offset`` its token offset in the sequence.
    ``ids`` holds the piece as little-endian unsigned 32-bit integers. Sequence ids are not consecutive.

    Only documents longer than ``capacity`` are split, unless a group's padding ratio would exceed ``max_padding``.
    In that case, the contents of its least-filled sequences are split to fill the others.
    """
    if capacity < 1 or group_pieces < 1:
        raise ValueError("Sequences and groups need room for at least one token")
    # Until packing, token ids are stored and shuffled in the smallest dtype that fits the vocabulary.
    token_dtype = np.min_scalar_type(
        max(get_max_token_id(tokenizer_path), eos_token_id)
    )

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("lot", "ascending")])
        sequences = _fill_gaps(
            first_fit(group["length"].to_pylist(), capacity), capacity, max_padding
        )
        item_indices, item_offsets, lengths = np.array(
            [part for parts in sequences for part in parts]
        ).T
        part_counts = np.array([len(parts) for parts in sequences])
        output_offsets = lengths_to_offsets(lengths)
        data, byte_offsets = pack_bytes(group["ids"])
        input_ids = data.view(token_dtype)
        starts = byte_offsets[item_indices] // token_dtype.itemsize + item_offsets
        ids = np.concatenate(
            [
                input_ids[start : start + length]
                for start, length in zip(starts, lengths)
            ],
            dtype="<u4",
        )
        return pa.table(
            {
                "doc_id": group["doc_id"].take(item_indices),
                "start": group["start"].to_numpy()[item_indices] + item_offsets,
                "length": lengths,
                "doc_tokens": group["doc_tokens"].take(item_indices),
                "sequence_id": (key[0].as_py() << 32)
                + np.repeat(np.arange(len(part_counts)), part_counts),
                "offset": output_offsets[:-1]
                - np.repeat(
                    output_offsets[lengths_to_offsets(part_counts)[:-1]], part_counts
                ),
                "ids": unpack_bytes(ids, output_offsets),
            }
        )

    pieces = _tokenize_and_split(
        documents, tokenizer_path, capacity, eos_token_id, token_dtype
    )
    pieces = skew.with_sampling_key(
        pieces, "doc_id, start, ids", seed, lambda df: storage.materialize(df, "pieces")
    )
    groups = pieces.withColumn(
        "group", pieces.lot % (pieces.count() // group_pieces + 1)
    )
    return groups.groupBy("group").applyInArrow(
        pack_group,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, n_tokens, doc_ids, offsets, ids``, padding ``ids`` to ``capacity``.

    ``offsets`` holds the start of each piece, for building attention masks that block cross-document attention.
    """
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', int({capacity} - n_tokens)))"
    sequences = pieces.groupBy("sequence_id").agg(
        *exprs(
            "sum(length) AS n_tokens",
            "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts",
        )
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        f"concat(aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)), {padding}) AS ids",
    )


class TournamentTree:
    """Track the remaining capacity of a list of bins. Each internal node holds the maximum of its two children."""

    def __init__(self, n_bins: int, capacity: int):
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def take(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough remaining capacity, and return the bin's index."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"No bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        bin_index = node - self._first_leaf
        remaining[node] -= size
        while node > 1 and remaining[node // 2] != (
            max_remaining := max(remaining[node], remaining[node ^ 1])
        ):
            node //= 2
            remaining[node] = max_remaining
        return bin_index


def first_fit(sizes: Sequence[int], capacity: int) -> list[list[BinItem]]:
    """Assign each item, in the order given, to the first bin with enough capacity, and return the bins."""
    tree = TournamentTree(len(sizes), capacity)
    bins = []
    for item_index, size in enumerate(sizes):
        bin_index = tree.take(size)
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append((item_index, 0, size))
    return bins


def _fill_gaps(
    bins: list[list[BinItem]], capacity: int, max_padding: float
) -> list[list[BinItem]]:
    """Drop the least-filled bins until padding is within bounds, and split their items across the largest gaps."""

    def used_capacity(parts: list[BinItem]) -> int:
        return sum(size for _, _, size in parts)

    total_tokens, n_bins = sum(map(used_capacity, bins)), len(bins)
    while (
        total_tokens < (1 - max_padding) * n_bins * capacity
        and total_tokens <= (n_bins - 1) * capacity
    ):
        n_bins -= 1
    if n_bins == len(bins):
        return bins
    bins = sorted(bins, key=used_capacity, reverse=True)
    unassigned = [part for parts in bins[n_bins:] for part in parts]
    for parts in reversed(bins[:n_bins]):
        remaining = capacity - used_capacity(parts)
        while remaining and unassigned:
            item_index, offset, size = unassigned.pop()
            if size > remaining:
                unassigned.append((item_index, offset + remaining, size - remaining))
            parts.append((item_index, offset, min(size, remaining)))
            remaining -= min(size, remaining)
    return bins[:n_bins]


def _tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    token_dtype: np.dtype,
) -> DataFrame:
    get_encoder = create_encoder_factory(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _CHUNK_BYTES):
                ids, offsets = get_encoder().encode(batch["text"][chunk])
                ids = np.insert(ids.astype(token_dtype), offsets[1:], eos_token_id)
                doc_tokens = np.diff(offsets) + 1
                n_pieces = -(-doc_tokens // capacity)
                doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
                starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
                lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": unpack_bytes(ids, lengths_to_offsets(lengths)),
                    }
                )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
