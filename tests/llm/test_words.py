"""Test the vectorized tokenizer against reference regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from tallyhouse.llm.words import (
    Words,
    alphanumeric,
    chunks,
    hash_strings,
    not_space,
    prose,
)
from tests.llm.corpus import lower

TEXTS = st.lists(
    st.none() | st.text("aAbZ09 \t\n\x0b.,é\0 \U0001f600", max_size=60), max_size=6
)
PATTERNS = {
    not_space: r"[^\x20\x09-\x0D]+",
    alphanumeric: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@limits(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokens_match_regex_and_hash_without_collisions(texts, is_word_char):
    words = Words(pa.array(["sliced off", None, *texts]).slice(2), is_word_char)
    expected = [re.findall(PATTERNS[is_word_char], lower(text)) for text in texts]
    flat_tokens = [token.encode() for tokens in expected for token in tokens]
    assert words.array().to_pylist() == flat_tokens
    assert words.counts.tolist() == list(map(len, expected))

    hashes = words.hashes()
    assert (
        len(set(zip(flat_tokens, hashes))) == len(set(flat_tokens)) == len(set(hashes))
    )
    assert np.array_equal(hashes, hash_strings(words.array()))


def test_prose_preserves_numbers_and_splits_on_unicode_punctuation():
    words = Words(pa.array(["“Pay” €1,250.50—or £3. Ça va?"]), prose, lower=False)
    assert b"|".join(words.array().to_pylist()).decode() == "Pay|1,250.50|or|3|Ça|va"


def test_chunks_contain_each_row_once_without_splitting_texts():
    texts = ["a" * 5, None, "b" * 40, "c", "d" * 9, ""]
    batch = pa.record_batch({"text": texts})
    chunk_texts = [
        chunk["text"].to_pylist()
        for chunk in chunks([batch.slice(0, 0), batch], size=10)
    ]
    assert len(chunk_texts) > 1 and sum(chunk_texts, []) == texts
