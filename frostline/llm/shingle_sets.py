"""Build the shingle sets of a corpus, sorted by ascending document frequency.

Nearly all shingles occur once, and one row per shingle would be several times larger than the text, so counting
is batched. Documents are partitioned into *blocks* and the hash space into *buckets*, both of bounded size
and growing in number with the corpus. Each block sends each bucket one packed array of its distinct
shingles with their counts; the bucket sums the counts and returns their frequency levels.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from frostline.llm.batches import lengths_to_offsets, pack_bytes, unpack_bytes
from frostline.llm.corpus import DOC_KEY, Corpus
from frostline.llm.hashing import WORD_BYTE_CLASSES, mix64, hash_shingles, hash_tokens
from frostline.llm.set_filters import LEVELS_PER_DOUBLING, JaccardThreshold
from frostline.storage import ScratchSpace

BLOCK_BYTES = 4 * 1024**2
HASH_BITS = 56

# The two halves of a set's 128-bit digest.
DIGEST_COLUMNS = ["digest_low", "digest_high"]


def build_ranked_sets(
    corpus: Corpus,
    shingle_size: int,
    threshold: JaccardThreshold,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``DOC_KEY``, set ``size``, ``DIGEST_COLUMNS`` and ``tokens`` of every document.

    ``tokens`` holds the sorted shingles that may also occur in another document. Unique shingles would sort
    first and cannot match, so they are omitted. ``tokens`` is null if too few remain to reach the threshold.
    """
    n_blocks = corpus.n_bytes // block_bytes + 1
    n_buckets = (n_blocks + 1) // 2

    def count_shingles(key: tuple, block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            _build_shingle_sets(block["text"], shingle_size)[0], return_counts=True
        )
        buckets, bucket_starts = np.unique(
            (shingles >> HASH_BITS - 32) * n_buckets >> 32, return_index=True
        )
        offsets = np.append(bucket_starts, len(shingles))
        # 32-bit fingerprints rarely collide within a bucket, and a collision only slightly overestimates frequency.
        return pa.table(
            {
                "bucket": buckets,
                "block": np.full(len(buckets), key[0].as_py()),
                "prints": unpack_bytes(shingles.astype(np.uint32), offsets),
                "counts": unpack_bytes(counts.astype(np.uint32), offsets),
            }
        )

    def compute_frequency_levels(partial_counts: pa.Table) -> pa.Table:
        (fingerprints, offsets), (counts, _) = (
            _numbers(partial_counts[name], np.uint32) for name in ("prints", "counts")
        )
        shingle_indices = np.unique(fingerprints, return_inverse=True)[1]
        levels = (
            LEVELS_PER_DOUBLING * np.log2(np.bincount(shingle_indices, counts))
        ).astype(np.uint8)
        return partial_counts.select(["block", "bucket"]).append_column(
            "levels", unpack_bytes(levels[shingle_indices], offsets)
        )

    def rank_shingles(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        shingles, offsets = _build_shingle_sets(block["text"], shingle_size)
        levels = _numbers(block_levels.sort_by("bucket")["levels"], np.uint8)[0][
            np.unique(shingles, return_inverse=True)[1]
        ]
        shared_indices = np.flatnonzero(levels)
        tokens = (
            levels[shared_indices].astype(np.int64) << HASH_BITS
            | shingles[shared_indices]
        )
        token_offsets = shared_indices.searchsorted(offsets)
        sizes = np.diff(offsets)
        n_shared = np.diff(token_offsets)
        can_match = (n_shared > 0) & (
            n_shared * threshold.below >= sizes * threshold.above
        )
        token_lists = [
            np.sort(tokens[start:stop]) if keep else None
            for start, stop, keep in zip(token_offsets, token_offsets[1:], can_match)
        ]
        digests = {
            name: np.diff(
                lengths_to_offsets(mix64(hashes.view(np.uint64)).view(np.int64))[
                    offsets
                ]
            )
            for name, hashes in zip(DIGEST_COLUMNS, (shingles, ~shingles))
        }
        columns = {
            "size": sizes.astype(np.int32),
            **digests,
            "tokens": pa.array(token_lists, pa.list_(pa.int64())),
        }
        return pa.table({name: block[name] for name in DOC_KEY} | columns)

    blocks = corpus.texts.selectExpr(
        "*", f"pmod(xxhash64(id, twin), {n_blocks}) AS block"
    )
    partial_counts = blocks.select("block", "text").groupBy("block")
    partial_counts = partial_counts.applyInArrow(
        count_shingles, "bucket long, block long, prints binary, counts binary"
    )
    frequency_levels = scratch.store(
        partial_counts.groupBy("bucket").applyInArrow(
            compute_frequency_levels, "block long, bucket long, levels binary"
        )
    )
    schema = "id long, twin long, size int, digest_low long, digest_high long, tokens array<long>"
    return (
        blocks.groupBy("block")
        .cogroup(frequency_levels.groupBy("block"))
        .applyInArrow(rank_shingles, schema)
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, and the offset of each text."""
    shingles, offsets = hash_shingles(
        *hash_tokens(pc.ascii_lower(texts), WORD_BYTE_CLASSES), shingle_size
    )
    shingles = (shingles >> 64 - HASH_BITS).view(np.int64)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices[:-1]], distinct_indices.searchsorted(offsets)


def _numbers(
    binary_column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = pack_bytes(binary_column)
    return data[: offsets[-1]].view(dtype), offsets // np.dtype(dtype).itemsize
