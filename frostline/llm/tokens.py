"""Encode batches of texts as token ids, using a ``tokenizers`` file."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from frostline.llm.batches import lengths_to_offsets

# A worker evicts the newer half of its word cache when the words and their ids exceed this size.
MEMO_BYTES = 96 * 1024**2

_IDS = pa.list_(pa.uint32())

# Contains every ASCII whitespace character, next to letters, digits, combining marks and punctuation.
_PROBE = " One two,\tthree's\n\n4 5\r\n- - \x0b\u0301é\x0c中 文  . "


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer treats whitespace only as a separator, a word has the same ids in any context. In
    that case each distinct word is encoded once and cached, which is several times faster. Any other
    tokenizer encodes the full texts.
    """

    def __init__(self, definition: str):
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ignores_white_space()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offset of each text. Texts must not be null."""
        if not self._by_word:
            encoded = self._encode_each(texts.to_pylist())
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        word_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return (
            encoded.flatten().to_numpy(),
            lengths_to_offsets(encoded.value_lengths().to_numpy())[word_offsets],
        )

    def _ignores_white_space(self) -> bool:
        if self._tokenizer.pre_tokenizer is None:
            return False
        if any(
            len(token.content.split()) != 1
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        return (
            self._encode_each([_PROBE]).flatten()
            == self._encode_each(_PROBE.split()).flatten()
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        chunks = [pa.array([], _IDS)]
        for start in range(0, len(texts), 256):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + 256], add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of ``distinct_words`` from the cache, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Look up the many cached words among the few requested ones to keep the hash table small.
        request_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[request_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(new_words.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


def create_encoder_factory(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the tokenizer file at ``path``, and return a function that gets the current worker's encoder."""
    # A worker keeps a broadcast value while its tasks use it, so the encoder and its word cache are reused across tasks.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def get_max_token_id(path: str) -> int:
    """Return the largest token id of the tokenizer at ``path``."""
    return max(Tokenizer.from_file(path).get_vocab().values())
