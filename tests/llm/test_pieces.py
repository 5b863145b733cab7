"""Test sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

import math
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from eventmart.llm.piece_lattice import Vocabulary
from eventmart.llm.pieces import decode_pieces, sample_segmentations
from eventmart.llm.queries import PIECE_MODEL, sampled_segmentations
from tests.builders import make_df, collect_records, collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_documents_from_texts,
    prose,
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def flat(model_path):
    return Vocabulary(model_path, smoothing=0.15)


def reference_distribution(text, vocabulary, model_path):
    model = SentencePieceProcessor(model_file=model_path)

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := model.piece_to_id(suffix[:length]):
                yield from (
                    (piece_id, *tail)
                    for tail in enumerate_segmentations(suffix[length:])
                )

    segmentations = enumerate_segmentations(f" {text}".replace(" ", "▁"))
    weights = {
        ids: math.exp(vocabulary.weights[list(ids)].sum()) for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_returns_each_segmentation_once_when_sample_size_exceeds_total(
    spark, flat, model_path
):
    expected = reference_distribution("thé  in", flat, model_path)
    rows = collect_records(
        sample_segmentations(
            create_documents_from_texts(spark, "thé  in"), flat, samples=500
        )
    )

    assert [row["rank"] for row in rows] == list(range(1, len(expected) + 1))
    assert {
        tuple(row["ids"]): math.exp(row["log_prob"]) for row in rows
    } == pytest.approx(expected)
    scores = [row["perturbed_score"] for row in rows]
    assert scores == sorted(scores, reverse=True)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_weights(
    spark, flat, model_path
):
    expected = reference_distribution("to a", flat, model_path)
    trials = 12_000
    rows = collect_records(
        sample_segmentations(
            create_documents_from_texts(spark, *["to a"] * trials), flat, samples=3
        )
    )
    counts = Counter((row["rank"], tuple(row["ids"])) for row in rows)
    estimates = defaultdict(float)
    for row in rows:
        estimates[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / trials
        )

    for ids, prob in expected.items():
        other_probs = (
            first_prob for other_ids, first_prob in expected.items() if other_ids != ids
        )
        second_prob = sum(
            first_prob * prob / (1 - first_prob) for first_prob in other_probs
        )
        assert counts[1, ids] / trials == pytest.approx(prob, abs=0.015)
        assert counts[2, ids] / trials == pytest.approx(second_prob, abs=0.015)
    assert estimates == pytest.approx(expected, abs=0.01)


def test_sample_round_trips_through_sentencepiece_decoder(
    spark, sample_dataset, sample_texts, model_path
):
    model = SentencePieceProcessor(model_file=model_path)
    rows = collect_records(sampled_segmentations(spark, sample_dataset))
    assert len({(row["doc_id"], *row["ids"]) for row in rows}) == 2 * len(sample_texts)
    for row in rows:
        assert (
            row["round_trip"]
            and model.decode(row["ids"]) == sample_texts[row["doc_id"]]
        )
        assert -math.inf < row["log_inclusion"] <= 0


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, flat):
    docs = create_documents_from_texts(spark, *(prose(seed % 5) for seed in range(40)))
    baseline = collect_tuples(sample_segmentations(docs, flat))
    assert collect_tuples(sample_segmentations(docs.repartition(7), flat)) == baseline
    assert collect_tuples(sample_segmentations(docs, flat, seed=1)) != baseline
    assert len({tuple(row[2]) for row in baseline}) == 80


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary):
    sampled_df = sample_segmentations(odd_docs, vocabulary)
    decoded_df = sampled_df.select(
        "doc_id", "rank", decode_pieces("ids", vocabulary), "round_trip"
    )
    assert collect_tuples(decoded_df) == sort_rows(
        (doc_id, rank, text or "", True)
        for doc_id, text in EDGE_CASE_ROWS
        for rank in ([1, 2] if text else [1])
    )
    assert sampled_df.where("doc_id = 4").distinct().count() == 2
    assert sample_segmentations(no_docs, vocabulary).isEmpty()
    assert values(
        sample_segmentations(odd_docs.where("doc_id = 1"), vocabulary), "ids"
    ) == [[]]


def test_decode_skips_special_and_invalid_ids_and_replaces_incomplete_utf8(
    spark, vocabulary
):
    letter_id, lead_byte_id = (int(vocabulary.byte_ids[byte]) for byte in b"x\xc3")
    id_lists = None, [], [0, 1, None, -5, 10**6, letter_id, 2], [lead_byte_id]
    ids_df = make_df(spark, "n int, ids array<int>", *enumerate(id_lists))
    decoded = collect_tuples(ids_df.select("n", decode_pieces("ids", vocabulary)))
    assert decoded == list(enumerate([None, "", "x", "\N{REPLACEMENT CHARACTER}"]))
