"""Test that each duplicate group's total weight is capped and other texts keep full weight."""

import pyarrow as pa
import pytest

from eventmart.llm.copy_weights import FULL_WEIGHT, find_copy_weights
from eventmart.llm.texts import split_words
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_from_texts, prose


def compute_weight_fractions(weights, texts):
    return list(
        weights.of(split_words(pa.array(texts, pa.string())), len(texts)) / FULL_WEIGHT
    )


def test_downweights_only_groups_exceeding_max_share(spark):
    footer = prose(3, 12)
    unique_texts = [f"{prose(seed, 300)}\n{footer}" for seed in range(100, 130)]
    texts = [prose(1)] * 40 + [prose(2)] * 10 + unique_texts
    weights = find_copy_weights(
        create_documents_from_texts(spark, *texts), max_group_share=0.125
    )
    assert compute_weight_fractions(weights, texts) == [0.25] * 40 + [1] * 40


def test_duplicate_rows_count_once_and_edge_case_texts_keep_full_weight(odd_docs):
    weights = find_copy_weights(odd_docs)
    expected = [0.5 if doc_id == 4 else 1 for doc_id, _ in EDGE_CASE_ROWS]
    assert (
        compute_weight_fractions(weights, [text for _, text in EDGE_CASE_ROWS])
        == expected
    )
    assert compute_weight_fractions(weights, [None, "too short"]) == [1, 1]


@pytest.mark.parametrize("share", [0, 1.5])
def test_rejects_out_of_range_max_group_share(no_docs, share):
    with pytest.raises(ValueError):
        find_copy_weights(no_docs, share)
