"""Tests for word hashing, with tokenization checked against a reference regex."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from eventmart.llm.word_keys import SHORT_WORD_BYTES, hash_words
from tests.llm.corpus import EDGE_CASE_ROWS, WORD_PATTERN

# Synthetic texts covering all ASCII whitespace, plus similar characters that are not delimiters.
TEXTS = [
    " a\tb\nc\vd\fe\rf ",
    "a\x00 a\x08\x0e\x1f b\xa0c d",
    None,
    "",
    "é" * 200,
    " \n",
]
TEXTS += [text for _, text in EDGE_CASE_ROWS]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize("part", [slice(None), slice(1, 5), slice(2, 4), slice(0)])
def test_splits_words_on_ascii_whitespace(kind, part):
    words = hash_words(pa.array(TEXTS, kind)[part])
    actual = zip(
        words.rows, words.spelled(np.arange(len(words.keys))).to_pylist(), strict=True
    )
    texts = enumerate(TEXTS[part])
    assert list(actual) == [
        (row_index, word)
        for row_index, text in texts
        for word in WORD_PATTERN.findall(text or "")
    ]


def test_hash_key_depends_on_every_byte_and_ignores_context():
    # Synthetic words of each length that differ by a single byte or by trailing null bytes.
    lengths = range(1, SHORT_WORD_BYTES + 10)
    words = [
        f"{'a' * i}b".ljust(length, "a") for length in lengths for i in range(length)
    ]
    words += ["c".ljust(length, "\x00") for length in lengths]
    words += Random(0).sample(words, len(words))
    keys = hash_words(pa.array([" ".join(words[:-9]), *words[-9:]])).keys.tolist()
    assert len(set(zip(words, keys, strict=True))) == len(set(keys)) == len(set(words))
