"""Tests that word-by-word encoding matches the reference tokenizer's full-text token IDs."""

from itertools import pairwise

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    get_reference_token_ids,
    load_reference_tokenizer,
    generate_text,
)
from tillscope.llm import tokenizer as module
from tillscope.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillscope.llm.tokenizer import Tokenizer

FRAGMENTS = [*"aZé×ÿİΣ9 \n\t\r.,!*'|<\x00\x1c\x85\xa0 　́中🙂", "'s", "<|endoftext|>"]


def encode_texts(tokenizer, texts, end_id=None):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_match_reference_tokenizer(file):
    tokenizer = Tokenizer.from_file(file)
    reference = load_reference_tokenizer(file)
    assert isinstance(module._get_encoder(tokenizer), module._CachingWordEncoder)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
        )
    )
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert encode_texts(tokenizer, texts, end_id=7) == expected

    assert_matches_reference()


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(module, "MAX_REMEMBERED_BYTES", 5000)
    monkeypatch.setattr(module, "_MAX_CHUNKS", 1)
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    texts = [generate_text(seed, 300) for seed in range(5)]
    assert [
        encode_texts(tokenizer, [text])[0] for text in texts
    ] == get_reference_token_ids(BYTE_TOKENIZER, texts)


def test_special_tokens_can_be_encoded_as_plain_text():
    assert encode_texts(Tokenizer.from_file(BYTE_TOKENIZER), ["<|endoftext|>"]) == [
        [50256]
    ]
    plain_text_tokenizer = Tokenizer.from_file(
        BYTE_TOKENIZER, special_tokens_as_text=True
    )
    assert 50256 not in encode_texts(plain_text_tokenizer, ["<|endoftext|>"])[0]
    assert plain_text_tokenizer.version != Tokenizer.from_file(BYTE_TOKENIZER).version


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsupported():
    reference = load_reference_tokenizer(BYTE_TOKENIZER)
    reference.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One, two.\nThree"
    assert encode_texts(Tokenizer("spaced", reference.to_str()), [text]) == [
        reference.encode(text).ids
    ]
