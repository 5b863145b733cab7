"""Tests for vectorized tokenization, n-gram hashing and training data sampling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmart.llm.documents import bounded_sample
from eventmart.llm.texts import block_slices, split_words
from tests.builders import collect_records
from tests.llm.corpus import WORD_PATTERN

text_lists = st.lists(st.none() | st.text("abÉ. \t\n\x1c\xa0", max_size=12), max_size=5)


def spelled(words):
    return words.distinct.take(words.codes).to_pylist()


@settings(max_examples=200)
@given(texts=text_lists, order=st.integers(1, 4))
def test_ngrams_respect_document_boundaries_and_hash_without_collisions(texts, order):
    word_lists = [WORD_PATTERN.findall(text or "") for text in texts]
    expected = [
        (row_index, tuple(words[i : i + order]))
        for row_index, words in enumerate(word_lists)
        for i in range(len(words) - order + 1)
    ]
    row_indices, hashes = split_words(pa.array(texts, pa.string())).ngrams(order)

    assert row_indices.tolist() == [row_index for row_index, _ in expected]
    ngrams = [ngram for _, ngram in expected]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_punctuation_is_stripped_or_tokenized_separately():
    words = split_words(pa.array(["Élan, -- BY-NC!!"]))
    assert spelled(words.folded()) == ["élan", "bync"]
    assert spelled(words.punctuation_apart()) == [
        "Élan",
        ",",
        "--",
        "BY",
        "-",
        "NC",
        "!!",
    ]


def test_block_slices_cover_all_rows_and_split_before_oversized_row():
    slices = block_slices(np.array([3, 3, 50, 0, 9]), 10)
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 5)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5_000)
    sample = collect_records(bounded_sample(df, 100))
    assert len(sample) == 100
    assert collect_records(bounded_sample(df.repartition(7), 100)) == sample
    assert bounded_sample(df.limit(30), 100).count() == 30
