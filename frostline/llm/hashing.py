"""Vectorised 64-bit hashing of tokens and shingles over batches of texts, using NumPy."""

import string

import numpy as np
import pyarrow as pa

from frostline.llm.batches import (
    sliding_uint64_view,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
)

# Lookup tables from byte to character class. A token is a run of bytes of the same non-zero class.
WORD_BYTE_CLASSES = bytes(
    0 if chr(byte) in string.whitespace else 1 for byte in range(256)
)
WORD_PUNCT_BYTE_CLASSES = bytes(
    2 if chr(byte) in string.punctuation else WORD_BYTE_CLASSES[byte]
    for byte in range(256)
)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_tokens(
    texts: pa.Array | pa.ChunkedArray, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise ``texts`` and return a flat array of token hashes, plus each text's offset into that array."""
    data, offsets = pack_bytes(texts)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.ones(offsets[-1] + 1, bool)
    np.not_equal(
        class_ids[1 : len(is_boundary)],
        class_ids[: len(is_boundary) - 1],
        out=is_boundary[1:],
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
    starts = boundaries[token_indices]
    return _hash_bytes(
        data, starts, boundaries[token_indices + 1] - starts
    ), np.searchsorted(starts, offsets)


def hash_shingles(
    tokens: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``shingle_size`` tokens in each text. A shorter, non-empty text yields one shingle."""
    n_tokens = np.diff(offsets)
    padded_starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(n_tokens))
    padded = np.zeros(len(tokens) + (shingle_size - 1) * (len(n_tokens) + 1), np.uint64)
    padded[concat_ranges(padded_starts, n_tokens)] = tokens
    window_hashes = padded[: len(padded) - shingle_size + 1].copy()
    for shift in range(1, shingle_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift + len(window_hashes)]
    n_shingles = np.maximum(n_tokens - shingle_size + 1, np.minimum(n_tokens, 1))
    return mix64(
        window_hashes[concat_ranges(padded_starts, n_shingles)]
    ), lengths_to_offsets(n_shingles)


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length byte ranges in 8-byte chunks. Most words fit in the first chunk."""
    chunks = sliding_uint64_view(data)
    hashes = (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    ) * GOLDEN_GAMMA
    long_indices = np.flatnonzero(lengths > 8)
    if long_indices.size:
        n_tail_chunks = (lengths[long_indices] - 1) // 8
        token_indices = np.repeat(long_indices, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_chunks = (
            chunks[starts[token_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[token_indices] - byte_offsets, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(tail_chunks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_tail_chunks)[:-1],
        )
    return mix64(hashes)
