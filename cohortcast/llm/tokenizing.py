"""Tokenize text with the `tokenizers` library, using a per-worker cache to avoid re-encoding repeated words.

A byte-level BPE tokenizer never merges across its pre-tokenizer's word boundaries. Texts are split into pieces at
guaranteed boundaries, and the token ids of each piece are cached. The result is identical to encoding the whole text,
at a fraction of the cost. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import codecs
import os
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortcast.llm.buffers import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    mix64,
)
from cohortcast.llm.documents import prepare_workers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Target bytes of text per `Encoder.encode` call.
BATCH_BYTES = 1 << 20

# Byte class flags: ASCII whitespace, first byte of a guaranteed non-whitespace character, letter, punctuation.
BLANK, VISIBLE, LETTER, MARK = 1, 2, 4, 8
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[list(b" \t\n\r")] = BLANK
BYTE_KINDS[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = VISIBLE
BYTE_KINDS[list(string.ascii_letters.encode())] |= LETTER
BYTE_KINDS[list(string.punctuation.encode())] |= MARK

# A piece the pre-tokenizer never splits: an optional space, then Latin, Greek, Cyrillic, kana, Han or Hangul letters.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁぁ-ゖァ-ヺ一-龥가-힣]+$"
# A byte-level vocabulary maps these bytes, in order, to code points from U+0100. All other bytes map to themselves.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
# This byte never occurs in valid UTF-8.
SEPARATOR_BYTE = 0xFF


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer JSON for use with `encoder_for`. Defaults to the byte-level BPE in `$TOKENIZER_DIR`."""
    prepare_workers(spark)
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    return Encoder(definition)


class Encoder:
    """Caching tokenizer wrapper that adds no special tokens and treats any in the input as ordinary text."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.by_pieces = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.model, models.BPE)
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        tokens = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(tokenizer.get_vocab_size())
        ]
        self.token_bytes = np.array([len(token) for token in tokens])
        self.cache = PieceCache()
        # The separator only prevents merges across words if it is a token itself and appears in no other token.
        self.divides = [
            token for token in tokens if BYTE_TO_UNICODE[SEPARATOR_BYTE] in token
        ] == [BYTE_TO_UNICODE[SEPARATOR_BYTE]]
        self.merger = Tokenizer(tokenizer.model)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` appended to each text, and the offsets of the texts."""
        ids, offsets = (
            self._encode_pieces(texts)
            if self.by_pieces
            else _encode_texts(self.tokenizer, texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = _find_safe_split_points(data, text_offsets)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        keys = self.cache.keys_of(data, piece_offsets)
        starts, counts = self.cache.look_up(keys)
        if len(misses := np.flatnonzero(counts == 0)):
            dict_array = (
                to_binary_array(data, piece_offsets).take(misses).dictionary_encode()
            )
            starts[misses], counts[misses] = self._store_new(dict_array.dictionary)[
                :, dict_array.indices.to_numpy()
            ]
            self.cache.remember(keys[:, misses], starts[misses], counts[misses])
        return (
            self.cache.ids.take(concat_ranges(starts, counts)),
            lengths_to_offsets(counts)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _store_new(self, pieces: pa.Array) -> np.ndarray:
        """Encode pieces into the cache's `ids` buffer and return each piece's start offset and token count."""
        is_word = pc.match_substring_regex(
            pieces.cast(pa.string()), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_word = is_word & self.divides
        spans = np.empty((2, len(pieces)), np.int64)
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_others),
        ):
            if mask.any():
                ids, offsets = encode(pieces.filter(mask))
                spans[:, mask] = self.cache.store(ids) + offsets[:-1], np.diff(offsets)
        return spans

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words in separator-delimited chunks with the BPE model alone, as they need no pre-tokenizer."""
        data, offsets = to_byte_buffer(words)
        delimited = np.insert(data, offsets[1:], SEPARATOR_BYTE)
        chunk_starts = [
            offsets[rows.start] + rows.start
            for rows in slice_by_size(np.diff(offsets), 1 << 10)
        ]
        chunks = (
            codecs.charmap_decode(chunk, "strict", BYTE_TO_UNICODE)[0]
            for chunk in np.split(delimited, chunk_starts[1:])
        )
        ids, _ = _encode_texts(self.merger, chunks)
        word_ends = np.flatnonzero(
            ids == self.merger.token_to_id(BYTE_TO_UNICODE[SEPARATOR_BYTE])
        )
        return np.delete(ids, word_ends), np.append(
            0, word_ends - np.arange(len(word_ends))
        )

    def _encode_others(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces with the full tokenizer, batching adjacent pieces whose boundary is a safe split point."""
        data, offsets = to_byte_buffer(pieces)
        chunk_starts = [
            offsets[rows.start] for rows in slice_by_size(np.diff(offsets), 1 << 10)
        ]
        must_split = ~_find_safe_split_points(data, offsets[:0])[offsets]
        # How trailing whitespace is split depends on what follows, so pieces that end in it are encoded separately.
        ends_in_whitespace = BYTE_KINDS[data[offsets[1:] - 1]] == BLANK
        must_split[:-1] |= ends_in_whitespace
        must_split[1:] |= ends_in_whitespace
        chunks = to_binary_array(
            data, np.union1d(offsets[must_split], chunk_starts)
        ).cast(pa.string())
        ids, _ = _encode_texts(self.tokenizer, chunks.to_pylist())
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)


class PieceCache:
    """Direct-mapped cache from short pieces to token ids. Keys hold the full piece, so there are no false hits."""

    SLOT_BITS = 21
    KEY_BYTES = 15
    # The cache is cleared once it holds more than this many token ids.
    CAPACITY = 1 << 23
    LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

    def __init__(self):
        # Each slot holds the key's two 64-bit words, then the packed start offset and count of its token ids.
        self.slots = np.zeros((1 << self.SLOT_BITS, 3), np.uint64)
        self.ids = np.zeros(2 * self.CAPACITY, "<u4")
        self.used = 0

    def keys_of(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build each piece's cache key: its first eight bytes, the next seven with its length, and its slot index."""
        words = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=(1,))
        lengths = np.minimum(np.diff(offsets), self.KEY_BYTES + 1)
        low = words[offsets[:-1]] & self.LOW_BYTES.take(lengths, mode="clip")
        high = (
            words[offsets[:-1] + 8] & self.LOW_BYTES.take(lengths - 8, mode="clip")
        ) << 8 | lengths.view(np.uint64)
        return np.stack(
            [
                low,
                high,
                mix64(low + high * np.uint64(0x9E3779B97F4A7C15))
                >> 64 - self.SLOT_BITS,
            ]
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's start offset in `ids` and its token count. The count is 0 on a cache miss."""
        if self.used > self.CAPACITY:
            self.slots[:], self.used = 0, 0
        low, high, spans = self.slots.take(keys[2].view(np.int64), axis=0).T
        spans = spans.view(np.int64) * ((low == keys[0]) & (high == keys[1]))
        return spans >> 4, spans & 15

    def store(self, ids: np.ndarray) -> int:
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.resize(self.ids, self.used)
        self.ids[start : self.used] = ids
        return start

    def remember(
        self, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        cacheable = keys[1] & 255 <= self.KEY_BYTES
        self.slots[keys[2, cacheable]] = np.column_stack(
            [keys[0], keys[1], (starts << 4 | counts).view(np.uint64)]
        )[cacheable]


def _encode_texts(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    # Encode one text per call so the library does not spawn threads that compete with other Spark tasks.
    ids_per_text = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids_per_text), "<u4"), lengths_to_offsets(
        [len(ids) for ids in ids_per_text]
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the pre-tokenizer splits regardless of context.

    These are before the last whitespace character preceding a word, after it unless it is a space, and between a
    letter and the punctuation that follows it.
    """
    flags = np.frombuffer(data.tobytes().translate(BYTE_KINDS.tobytes()), np.uint8)
    pair_flags = flags[:-1] & flags[1:] >> 1
    pair_flags[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(pair_flags)] = is_last_whitespace = pair_flags & BLANK != 0
    is_boundary[1 : len(pair_flags) + 1] |= is_last_whitespace & (
        data[:-1] != ord(" ")
    ) | (pair_flags & LETTER != 0)
    return is_boundary
