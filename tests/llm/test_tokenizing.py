import os
import re
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.llm.tokenizing import PLAIN_WORD_PATTERN, Encoder, PieceCache
from tests.llm.support import prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    "\xa0",
    "\u3000",
    "\x85",
    "\x00",
    "a",
    "word",
    "'s",
    "'",
    ".",
    "1",
    "é",
]
FRAGMENTS += [
    "😀",
    "中",
    "<|endoftext|>",
    "fifteen_bytes__",
    "averyveryverylongword",
    "averyveryverylongward",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_definition):
    return Encoder(tokenizer_definition)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [plain_ids(text) + [7] for text in texts]


def test_pre_tokenizer_does_not_split_word_of_plain_letters(encoder, plain_ids):
    word = " " + "".join(
        filter(re.compile(PLAIN_WORD_PATTERN).fullmatch, map(chr, range(1 << 16)))
    )
    assert (
        encoder.divides
        and len(encoder.tokenizer.pre_tokenizer.pre_tokenize_str(word)) == 1
    )
    assert encode_texts(encoder, [word, "ÿ ÿÿ", "word\n"]) == [
        plain_ids(text) + [7] for text in (word, "ÿ ÿÿ", "word\n")
    ]


def test_cache_collisions_and_overflow_do_not_affect_output(
    monkeypatch, tokenizer_definition, plain_ids
):
    monkeypatch.setattr(PieceCache, "SLOT_BITS", 4)
    monkeypatch.setattr(PieceCache, "CAPACITY", 300)
    small_cache_encoder = Encoder(tokenizer_definition)
    for text in (prose(seed, 20 * seed) for seed in range(20)):
        assert encode_texts(small_cache_encoder, [text]) == [plain_ids(text) + [7]]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    encoder = Encoder(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
            encoding="utf-8"
        )
    )
    assert not encoder.by_pieces
    assert encode_texts(encoder, [prose(1)]) == [
        encoder.tokenizer.encode(prose(1), add_special_tokens=False).ids + [7]
    ]
