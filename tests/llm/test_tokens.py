import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from offblock.llm.tokens import Encoder, load_tokenizer
from tests.llm.corpus import library_ids

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "the",
    "ing",
    "é",
    "ß",
    "λ",
    "ж",
    "×",
    "'s",
    "7",
    ",",
    "中",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_tokenizer())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), max_size=4)
)
def test_matches_tokenizer_on_mixed_text(encoder, texts):
    assert encoder.encode_texts(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_matches_tokenizer_on_european_characters(encoder):
    text = "".join(
        f" a{chr(code_point)}e {chr(code_point)}" for code_point in range(1, 0x500)
    )
    assert encoder.encode_texts(pa.array([text])).to_pylist() == [library_ids(text)]


@pytest.mark.parametrize(
    ("piece", "merges", "whole_words"),
    [("aĠ", [("a", "Ġ")], False), ("Ġba", [], True)],
    ids=["merge", "lookup"],
)
def test_matches_tokenizer_when_vocabulary_requires_pre_tokenization(
    piece, merges, whole_words
):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*sorted(ByteLevel.alphabet()), piece])
    }
    tokenizer = Tokenizer(BPE(vocabulary, merges, ignore_merges=whole_words))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    text = " a ba ca"
    assert Encoder(tokenizer.to_str()).encode_texts(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]
