"""Text features for the quality classifier: character and word ratios, and a hashed bag of words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortcast.llm.buffers import (
    to_binary_array,
    to_byte_buffer,
    find_run_boundaries,
    hash_words,
)
from cohortcast.llm.stop_words import STOP_WORDS

WORD_BITS = 20
WORD_BUCKETS = 1 << WORD_BITS

PROSE_PUNCTUATION = ".,;:'\"()-?"
SYMBOLS = "".join(char for char in string.punctuation if char not in PROSE_PUNCTUATION)
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    PROSE_PUNCTUATION,
    SYMBOLS,
    "\n",
)
N_RATIO_FEATURES = len(CHARACTER_CLASSES) + 4

_CLASS_OF_BYTE = bytes(
    sum(i for i, chars in enumerate(CHARACTER_CLASSES, 1) if chr(b) in chars)
    for b in range(256)
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_IS_STOP_WORD = np.zeros(WORD_BUCKETS, bool)
_IS_STOP_WORD[hash_words(pa.array(sorted(STOP_WORDS)))[0] % WORD_BUCKETS] = True


def extract_text_features(texts: pa.Array) -> dict[str, pa.Array]:
    """Return two binary columns: `shares` (float32 ratios) and `words` (sorted distinct uint32 word hash buckets).

    The ratios are the per-byte rates of each character class and of words, followed by the per-word rates of stop
    words, distinct words and consecutively repeated words.
    """
    n_texts = len(texts)
    data, offsets = to_byte_buffer(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    class_positions = np.flatnonzero(byte_classes != 0)
    class_ids = byte_classes[class_positions]
    class_offsets = np.searchsorted(class_positions, offsets)
    class_counts = [
        _count_per_text(class_ids == i + 1, class_offsets)
        for i in range(len(CHARACTER_CLASSES))
    ]

    cleaned_bytes = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    hashes, word_offsets = hash_words(
        pc.utf8_lower(to_binary_array(cleaned_bytes, offsets).view(pa.string()))
    )
    n_words = np.diff(word_offsets)
    buckets = (hashes % WORD_BUCKETS).astype(np.int64)
    text_word_keys = np.repeat(np.arange(n_texts) << WORD_BITS, n_words) | buckets
    repeat_counts = _count_per_text(
        np.diff(text_word_keys, prepend=-1) == 0, word_offsets
    )
    text_word_keys.sort()
    text_word_keys = text_word_keys[find_run_boundaries(text_word_keys)[:-1]]
    key_offsets = np.searchsorted(text_word_keys, np.arange(n_texts + 1) << WORD_BITS)

    byte_ratios = np.stack([*class_counts, n_words]) / np.maximum(np.diff(offsets), 1)
    word_counts = np.stack(
        [
            _count_per_text(_IS_STOP_WORD[buckets], word_offsets),
            np.diff(key_offsets),
            repeat_counts,
        ]
    )
    ratios = np.vstack([byte_ratios, word_counts / np.maximum(n_words, 1)]).T.astype(
        "<f4", order="C"
    )
    return {
        "shares": to_binary_array(
            ratios.ravel(), np.arange(n_texts + 1) * N_RATIO_FEATURES
        ),
        "words": to_binary_array(
            (text_word_keys % WORD_BUCKETS).astype("<u4"), key_offsets
        ),
    }


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
