"""Tests for the window network's math and the trained model's scores on held-out text."""

import math
import tracemalloc
from collections import Counter
from dataclasses import replace
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from eventmart.llm.pseudo_likelihood import (
    build_vocabulary,
    score_documents,
    train_masked_model,
)
from eventmart.llm.queries import language_model_scores
from eventmart.llm.window_network import WindowNetwork
from eventmart.llm.word_keys import hash_words
from tests.builders import collect_records, collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    sort_rows,
    create_documents_from_texts,
)

SMALL_NETWORK = WindowNetwork(classes=4, reach=2, embedding=3, hidden=5)


@pytest.fixture
def parameters():
    return np.random.default_rng(1).normal(
        size=len(SMALL_NETWORK.initial_parameters(np.ones(16)))
    )


def sentences(seed):
    """Generate synthetic word triples whose middle word is predictable from either neighbour."""
    return " ".join(f"a{n} b{n} c{n}" for n in Random(seed).choices(range(10), k=100))


def test_token_probabilities_sum_to_one(parameters):
    log_probs = SMALL_NETWORK.log_probs(
        parameters, np.tile([16, 3, 0, 9], (16, 1)), np.arange(16)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(2)
    batch = rng.integers(17, size=(30, 4)), np.sort(rng.integers(16, size=30))
    steps = 1e-6 * np.eye(len(parameters))
    log_prob_minus, log_prob_plus = (
        np.array(
            [
                SMALL_NETWORK.log_probs(parameters + sign * step, *batch).sum()
                for step in steps
            ]
        )
        for sign in (-1, 1)
    )
    assert SMALL_NETWORK.gradient(parameters, *batch) == pytest.approx(
        (log_prob_minus - log_prob_plus) / 2e-6, abs=1e-5
    )


def test_in_place_update_matches_dense_adagrad(parameters):
    rng = np.random.default_rng(3)
    batch = rng.integers(9, size=(30, 4)), np.sort(rng.integers(11, size=30))
    gradient = SMALL_NETWORK.gradient(parameters, *batch)
    expected = parameters - 0.1 * gradient / np.sqrt(1 + gradient**2)
    SMALL_NETWORK.descend(parameters, np.ones_like(parameters), *batch, 0.1)
    assert parameters == pytest.approx(expected)


def test_shared_slot_tokens_have_context_dependent_probabilities():
    network = replace(SMALL_NETWORK, vocabulary=60)
    rng = np.random.default_rng(4)
    counts = np.arange(60.0, 0, -1)
    tokens = np.arange(60)
    initial_params = network.initial_parameters(counts)
    random_params = rng.normal(size=len(initial_params))
    windows_a, windows_b = (
        np.tile(window, (60, 1)) for window in ([60, 3, 0, 59], [1, 2, 58, 4])
    )

    unigram_probs = (counts + 0.5) / (counts + 0.5).sum()
    assert np.exp(
        network.log_probs(initial_params, windows_a, tokens)
    ) == pytest.approx(unigram_probs, rel=1e-4)
    log_probs_a, log_probs_b = (
        network.log_probs(random_params, windows, tokens)
        for windows in (windows_a, windows_b)
    )
    assert np.exp(log_probs_a).sum() == pytest.approx(1)
    assert len(set((log_probs_a - log_probs_b).round(9))) == 60


def test_shared_slot_update_matches_finite_differences():
    network = replace(SMALL_NETWORK, vocabulary=60)
    rng = np.random.default_rng(5)
    parameters = rng.normal(size=len(network.initial_parameters(np.ones(60))))
    batch = rng.integers(61, size=(40, 4)), np.sort(rng.integers(60, size=40))
    steps = 1e-6 * np.eye(len(parameters))
    log_prob_minus, log_prob_plus = (
        np.array(
            [
                network.log_probs(parameters + sign * step, *batch).sum()
                for step in steps
            ]
        )
        for sign in (-1, 1)
    )
    gradient = (log_prob_minus - log_prob_plus) / 2e-6
    assert network.gradient(parameters, *batch) == pytest.approx(gradient, abs=1e-5)
    expected = parameters - 0.1 * gradient / np.sqrt(1 + gradient**2)
    network.descend(parameters, np.ones_like(parameters), *batch, 0.1)
    assert parameters == pytest.approx(expected, abs=1e-6)


@pytest.fixture
def full_batch():
    """Return a network with a 90,000-token vocabulary, its parameters and a Zipf-distributed batch."""
    network = WindowNetwork(vocabulary=90_000)
    counts = 1e7 / np.arange(1, 90_001)
    samples = np.random.default_rng(6).choice(
        len(counts), (4096, 5), p=counts / counts.sum()
    )
    return (
        network,
        network.initial_parameters(counts),
        (samples[:, 1:], np.sort(samples[:, 0])),
    )


def measure_peak_memory_mb(func):
    """Return the peak memory usage of ``func`` in MB, measured after one warm-up call."""
    func()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_batch_peak_memory_fits_in_cache(full_batch):
    network, parameters, batch = full_batch
    squared_grads = np.ones_like(parameters)
    assert (
        measure_peak_memory_mb(
            lambda: network.descend(parameters, squared_grads, *batch, 0.1)
        )
        < 5
    )
    assert measure_peak_memory_mb(lambda: network.log_probs(parameters, *batch)) < 2.5


def test_tiled_update_matches_untiled_update(full_batch, monkeypatch):
    network, initial_params, batch = full_batch
    initial_params += (
        np.random.default_rng(7)
        .normal(0, 0.1, len(initial_params))
        .astype(initial_params.dtype)
    )
    tiled = initial_params.copy()
    untiled = initial_params.copy()
    network.descend(tiled, np.ones_like(initial_params), *batch, 0.1)
    monkeypatch.setattr(
        "eventmart.llm.window_network.TILE_ENTRIES", len(initial_params)
    )
    network.descend(untiled, np.ones_like(initial_params), *batch, 0.1)
    assert np.array_equal(tiled, untiled) and not np.array_equal(tiled, initial_params)


def test_batch_without_shared_slots_has_zero_gradient_for_other_classes_and_branch_nodes():
    network = replace(SMALL_NETWORK, vocabulary=18)
    rng = np.random.default_rng(8)
    parameters = rng.normal(size=len(network.initial_parameters(np.ones(18))))
    gradient = network.gradient(parameters, np.array([[18, 3, 0, 9]]), np.array([0]))
    num_unused = (3 * network.classes + 2) * (network.hidden + 1)
    assert gradient[-num_unused - 1] and not gradient[-num_unused:].any()


def test_larger_vocabulary_does_not_increase_softmax_size(spark):
    text = " ".join(f"w{i}x" for i in range(500))
    network = train_masked_model(
        create_documents_from_texts(spark, text, text), SMALL_NETWORK
    ).network
    assert network.tokens > 500 and network.classes == SMALL_NETWORK.classes


def test_windows_mask_target_token_and_respect_document_boundaries():
    windows = SMALL_NETWORK.windows(np.array([0, 0, 0, 2]), np.array([1, 2, 3, 4]))
    assert windows.tolist() == [
        [16, 16, 2, 3],
        [16, 1, 3, 16],
        [1, 2, 16, 16],
        [16] * 4,
    ]


def test_vocabulary_counts_match_corpus_word_counts(sample_docs, sample_texts):
    words = [
        word for text in sample_texts.values() for word in WORD_PATTERN.findall(text)
    ]
    vocabulary, rare_counts = build_vocabulary(sample_docs, 400)
    assert vocabulary.counts.sum() == len(words)
    frequent_counts = vocabulary.counts[vocabulary.token_of[vocabulary.outlines :]]
    counts = [*frequent_counts[: len(vocabulary.frequent)], *values(rare_counts, "n")]
    assert sorted(counts) == sorted(Counter(words).values())


def test_encoding_avoids_per_word_hash_calls(spark):
    frequent_text, rare_text = (
        " ".join(f"{prefix}{i}x" for i in range(500)) for prefix in "wr"
    )
    vocabulary, _ = build_vocabulary(
        create_documents_from_texts(spark, frequent_text, frequent_text, rare_text), 16
    )
    with patch(
        "eventmart.llm.word_keys.xxh3_64_intdigest", wraps=xxh3_64_intdigest
    ) as hash_spy:
        tokens, rare_positions = vocabulary.encode(
            hash_words(pa.array([frequent_text, rare_text]))
        )
    hash_spy.assert_called_once_with(b"rx")
    assert len(set(tokens)) == 501 and rare_positions.tolist() == list(range(500, 1000))


def test_network_grows_to_include_all_words_meeting_min_count(spark):
    text = " ".join(f"w{i}x" for i in range(5_000))
    model = train_masked_model(
        create_documents_from_texts(spark, text, text, text, "once")
    )
    assert len(model.vocabulary.frequent) == 5_000 < model.network.tokens


def test_rare_words_in_same_bucket_have_likelihood_proportional_to_count(spark):
    # Synthetic corpus in which the rare words share their first and last letters.
    common_text = " ".join(f"w{i}" for i in range(20))
    corpus = create_documents_from_texts(
        spark, *[f"{common_text} " * 100] * 60, "table table table tile"
    )
    model = train_masked_model(corpus, SMALL_NETWORK)
    texts = (f"w1 w2 {word} w3 w4" for word in ("table", "tile", "tqzxe"))
    scores = collect_tuples(
        score_documents(create_documents_from_texts(spark, *texts), model),
        "doc_id",
        "log_likelihood",
    )
    seen_three_times, seen_once, unseen = (
        log_likelihood for _, log_likelihood in scores
    )

    assert seen_three_times - seen_once == pytest.approx(math.log(3), abs=1e-4)
    assert seen_once - unseen == pytest.approx(math.log(2), abs=1e-4)
    assert values(model.rare_counts, "n") == [1, 3]


def test_mismatched_left_or_right_context_increases_perplexity(spark):
    corpus = create_documents_from_texts(spark, *map(sentences, range(600)))
    model = train_masked_model(corpus, WindowNetwork(classes=8), epochs=2)
    held_out = sentences(-1)
    texts = held_out, " ".join(Random(0).sample(held_out.split(), 300))
    texts += "c4 a1 b1 c1 a7", "c4 a2 b1 c1 a7", "c4 a1 b1 c2 a7"
    scores = collect_tuples(
        score_documents(create_documents_from_texts(spark, *texts), model),
        "doc_id",
        "pseudo_perplexity",
    )
    original, shuffled, matching, wrong_left, wrong_right = (
        score for _, score in scores
    )

    assert original < 1.5 and shuffled > 30
    assert 1.5 * matching < min(wrong_left, wrong_right)


def test_model_outperforms_unigram_baseline_on_held_out_documents(sample_docs):
    model = train_masked_model(sample_docs.where("doc_id % 5 > 0"))
    unigram = replace(
        model, parameters=model.network.initial_parameters(model.vocabulary.counts)
    )
    trained_score, baseline_score = (
        sum(
            values(
                score_documents(sample_docs.where("doc_id % 5 = 0"), candidate),
                "log_likelihood",
            )
        )
        for candidate in (model, unigram)
    )
    assert trained_score > 0.97 * baseline_score


def test_scores_every_word_in_sample_dataset(spark, sample_dataset, sample_texts):
    counts = collect_tuples(
        language_model_scores(spark, sample_dataset), "doc_id", "n_tokens"
    )
    assert counts == [
        (doc_id, len(WORD_PATTERN.findall(text)))
        for doc_id, text in sample_texts.items()
    ]


def test_edge_case_rows_have_finite_scores(odd_docs):
    scored_df = score_documents(odd_docs, train_masked_model(odd_docs, SMALL_NETWORK))
    expected = sort_rows(
        (doc_id, len(WORD_PATTERN.findall(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_tuples(scored_df, "doc_id", "n_tokens") == expected
    for _, num_tokens, log_likelihood, perplexity in collect_tuples(scored_df):
        assert -math.inf < log_likelihood <= 0
        assert (num_tokens == 0) == (log_likelihood == 0) == (perplexity is None)


def test_empty_corpus_produces_uniform_model(spark, no_docs):
    model = train_masked_model(no_docs, SMALL_NETWORK)
    assert score_documents(no_docs, model).isEmpty()
    (row,) = collect_records(
        score_documents(create_documents_from_texts(spark, "any words"), model)
    )
    assert row["pseudo_perplexity"] == pytest.approx(SMALL_NETWORK.tokens)
