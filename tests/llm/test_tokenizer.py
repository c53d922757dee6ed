"""Test encoding against the reference tokenizer libraries, and word splitting against a regex."""

import re

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lotmend.llm.tokenizer import Tokenizer
from lotmend.llm.words import WHITESPACE, WordBatch, slice_text_batches

TEXT_FRAGMENTS = [
    *"aB'sé1 \n\r\t\x1c\x85\xa0 　🙂р",
    "  ",
    "'ll",
    "\n\n",
    "<|endoftext|>",
    "the",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(["cut off", *texts])[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    tokenizer = Tokenizer.named(name)
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)

    @HYPOTHESIS_SETTINGS
    @given(TEXTS_STRATEGY)
    def assert_ids_match(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encode_texts(tokenizer, texts) == expected

    assert_ids_match()


def test_token_ids_match_sentencepiece_library():
    tokenizer = Tokenizer.named("piece_bpe_32k.model")
    texts = ["", " two  words\n", "Я🙂"]
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=tokenizer.content
    )
    assert encode_texts(tokenizer, texts) == reference_tokenizer.encode(texts)
    assert tokenizer.digest != Tokenizer.named().digest


def test_rejects_unsupported_extension_and_unset_tokenizer_dir(monkeypatch):
    with pytest.raises(ValueError, match="does not end in"):
        Tokenizer.named("byte_bpe_50k.tiktoken")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Tokenizer.named()


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_splits_words_on_separators(texts):
    word_batch = WordBatch.split(pa.array(texts), WHITESPACE)
    flat_words = word_batch.vocabulary.take(word_batch.codes).to_pylist()
    actual = [
        flat_words[start:end]
        for start, end in zip(word_batch.bounds, word_batch.bounds[1:])
    ]
    assert actual == [
        re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts
    ]


def test_batch_slices_are_bounded_and_keep_texts_intact():
    batch = pa.record_batch({"text": ["a" * 700_000] * 9 + ["b" * 5_000_000, None, ""]})
    slices = list(slice_text_batches([batch, batch.slice(0, 0)]))
    assert max(map(len, slices)) <= 3 and pa.concat_batches(slices) == batch
