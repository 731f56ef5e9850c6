"""Test windowed encoding of long spans with no safe split point against single-pass encoding."""

import random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pennantry.llm.boundaries import byte_alphabet, is_plain_byte_bpe
from pennantry.llm.tokenizer import Tokenizer
from pennantry.llm.windows import WINDOW_BYTES, WindowEncoder
from tests.llm.corpus import token_ids, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"a7=-.' \n\t\xa0é中\U0001f600",
    "ab",
    "'s",
    "'re",
    "\r\n",
    "ÃÂ",
    "<|endoftext|>",
]
MOTIFS = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=4).map("".join)
REPETITIVE_TEXTS = st.lists(
    st.builds(str.__mul__, MOTIFS, st.integers(1, 400)), max_size=5
).map("".join)


def random_text(alphabet: str, length: int) -> str:
    return "".join(random.Random(alphabet).choices(alphabet, k=length))


def build_byte_level_tokenizer(merges, alphabet=byte_alphabet()):
    vocab = [*alphabet, *map("".join, merges)]
    model = tokenizers.models.BPE(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    tokenizer = tokenizers.Tokenizer(model)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    return tokenizer


@pytest.fixture
def window_sizes(monkeypatch):
    sizes = []
    encode_window = WindowEncoder._encode_window

    def encode_window_spy(encoder, data):
        sizes.append(len(data))
        return encode_window(encoder, data)

    monkeypatch.setattr(WindowEncoder, "_encode_window", encode_window_spy)
    return sizes


def test_merging_windows_preserves_tokens():
    encoder = WindowEncoder(
        tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(REPETITIVE_TEXTS, st.integers(256, 600))
    def check(text, window_bytes):
        assert encoder.encode(text, window_bytes).tolist() == token_ids(text)

    check()


def test_tokenizer_input_never_exceeds_window_size(spark, window_sizes):
    spans = [
        random_text(alphabet, 150_000)
        for alphabet in ("ACGT", "0123456789", " \n", "a", "=")
    ]
    texts = [
        f"It reads: {span} and ends." for span in (*spans, "<|endoftext|>" * 12_000)
    ]
    encoded = Tokenizer(spark).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == list(map(token_ids, texts))
    assert max(window_sizes) == WINDOW_BYTES and len(window_sizes) == 3 * len(texts)


def test_windows_grow_when_word_suffix_affects_prefix_tokens(window_sizes):
    # Use a synthetic BPE model that merges letter pairs from right to left.
    word = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXY"
    hf_tokenizer = build_byte_level_tokenizer(list(zip(word, word[1:]))[::-1])
    assert (
        WindowEncoder(hf_tokenizer).encode(word, 32).tolist()
        == hf_tokenizer.encode(word).ids
    )
    assert window_sizes[-1] == len(word)


def test_plain_byte_bpe_requires_complete_byte_alphabet():
    assert is_plain_byte_bpe(build_byte_level_tokenizer([]))
    assert not is_plain_byte_bpe(
        build_byte_level_tokenizer([], byte_alphabet().replace("q", ""))
    )
