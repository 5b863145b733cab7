"""Test quality counts and scores against reference implementations, and filtering against held-out labels."""

import math
import re
from collections import Counter
from random import Random

import pytest

from eventmart.llm import quality
from eventmart.llm.queries import quality_verdicts
from eventmart.sources.dataset import Dataset
from tests.builders import make_df, collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    sort_rows,
    create_documents_from_texts,
    prose,
)


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    num_repeated = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def collect_counts(assessed_df):
    return collect_tuples(assessed_df, "doc_id", *quality.COUNT_COLUMNS, "base_failed")


def test_sample_counts_match_reference(spark, sample_dataset, sample_texts):
    expected = [
        (doc_id, *reference_counts(text)) for doc_id, text in sample_texts.items()
    ]
    assert collect_counts(quality_verdicts(spark, sample_dataset)) == expected


def test_edge_case_rows_are_assessed_and_filtering_preserves_schema(odd_docs):
    model = quality.fit_quality_model(odd_docs, odd_docs)
    expected = sort_rows(
        (doc_id, *reference_counts(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_counts(quality.assess_quality(odd_docs, *model)) == expected

    filtered_df = quality.drop_low_quality_documents(odd_docs, *model)
    assert filtered_df.schema == odd_docs.schema
    assert values(filtered_df, "doc_id") == [None, 4, 4, 5, 5, 7]


def test_empty_corpus_produces_zero_log_ratios_and_no_rows(no_docs):
    model = quality.fit_quality_model(no_docs, no_docs)
    assert not model.log_ratios.any()
    assert quality.assess_quality(no_docs, *model).isEmpty()


def test_thresholds_are_inclusive(spark, no_docs):
    unique_words = [f"w{i}" for i in range(50)]
    word_lists = (
        unique_words,
        unique_words[:49],
        ["a"] * 25 + unique_words[:25],
        ["a"] * 26 + unique_words[:25],
    )
    docs = create_documents_from_texts(spark, *map(" ".join, word_lists))
    assessed_df = quality.assess_quality(
        docs, quality.fit_log_ratios(docs, no_docs), min_score=0
    )
    assert values(assessed_df.where("kept"), "doc_id") == [0, 2]


def test_score_is_mean_smoothed_log_ratio(spark):
    def extract_ngrams(text):
        words = text.split()
        return words + list(zip(words, words[1:], strict=False))

    texts = ["a b a b c", "b c d", "x x x a"]
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    target_counts = Counter(extract_ngrams(texts[0]))
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 2) / (raw_counts[ngram] * target_fraction + 2)
        )
        for ngram in raw_counts
    }

    docs = create_documents_from_texts(spark, *texts)
    model = quality.fit_quality_model(docs, docs.where("doc_id = 0"))
    scored_df = quality.assess_quality(docs, *model)
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    ]
    assert [
        score for _, score in collect_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    rows = (
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, None, 0),
        (3, 1, 1),
        (4, 0, 0),
        (None, 1, 0),
    )
    labels = make_df(spark, "doc_id long, quality int, toxic int", *rows)
    assert values(
        quality.select_trusted_documents(
            create_documents_from_texts(spark, *"abcdef"), labels
        ),
        "doc_id",
    ) == [0, 1]


def test_predictions_match_held_out_labels(spark, sample_dataset, sample_docs):
    labels = Dataset(spark, sample_dataset).table("labels")
    trusted_df = quality.select_trusted_documents(
        sample_docs, labels.where("doc_id % 3 > 0")
    )
    assessed_df = quality.assess_quality(
        sample_docs, *quality.fit_quality_model(sample_docs, trusted_df)
    )
    held_out_df = assessed_df.where("NOT base_failed").join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    confusion_matrix = Counter(collect_tuples(held_out_df, "quality", "kept"))

    assert confusion_matrix[0, False] >= 5 and confusion_matrix[0, True] == 0
    assert confusion_matrix[1, True] >= 50 and confusion_matrix[1, False] == 0


def test_rejects_spam_below_one_percent_of_corpus(spark, tmp_path):
    # Synthetic spam documents.
    spam_words = [f"WIN{i}" for i in range(30)]
    spam_texts = [" ".join(Random(seed).choices(spam_words, k=80)) for seed in range(4)]
    docs = create_documents_from_texts(
        spark, *spam_texts, *(prose(seed, 300) for seed in range(4, 1_000))
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = ((doc_id, 1, 0) for doc_id in range(700, 1_000))
    labels = make_df(spark, "doc_id long, quality int, toxic int", *rows)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rejected_df = quality_verdicts(spark, str(tmp_path)).where(
        "NOT base_failed AND NOT kept"
    )
    assert values(rejected_df, "doc_id") == [0, 1, 2, 3]


def test_group_share_cap_prevents_rejection_of_untrusted_near_duplicates(spark):
    def generate_words(seed):
        return [f"w{i}" for i in Random(seed).choices(range(3000), k=80)]

    near_duplicates = [generate_words(0) for _ in range(300)]
    for i, words in enumerate(near_duplicates[:200]):
        words[i % 80] = f"w{i}"
    non_duplicates = [generate_words(seed) for seed in range(1, 601)]
    docs = create_documents_from_texts(
        spark, *map(" ".join, near_duplicates + non_duplicates)
    )
    trusted_df = docs.where("doc_id >= 500")

    def get_rejected_ids(**fit_kwargs):
        model = quality.fit_quality_model(docs, trusted_df, **fit_kwargs)
        return values(quality.assess_quality(docs, *model).where("NOT kept"), "doc_id")

    assert get_rejected_ids(max_group_share=1) == list(range(300))
    assert get_rejected_ids() == []


def test_log_ratios_are_independent_of_partitioning(spark):
    docs = create_documents_from_texts(
        spark, *(prose(min(seed, 9)) for seed in range(30))
    )
    repartitioned_df = docs.repartition(3)
    models = [
        quality.fit_quality_model(df, df.where("doc_id < 12"))
        for df in (docs, repartitioned_df)
    ]
    assert models[0].log_ratios.tolist() == models[1].log_ratios.tolist()
    assert models[0].min_score == models[1].min_score
