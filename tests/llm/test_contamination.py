"""Test containment search against a brute-force comparison of all document-item pairs."""

from random import Random

import pyarrow as pa
import pytest

from eventmart.llm.contamination import (
    ContainmentIndex,
    drop_contaminated,
    find_contamination,
)
from eventmart.llm.queries import benchmark_leaks
from eventmart.llm.texts import split_words
from eventmart.sources.dataset import Dataset
from tests.builders import make_df, collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    sort_rows,
    create_documents_from_texts,
    prose,
)


def get_shingles(text):
    normalized = (
        "".join(filter(str.isalnum, word.lower()))
        for word in WORD_PATTERN.findall(text or "")
    )
    words = list(filter(None, normalized))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def reference_matches(texts, items):
    shingled_items = [(item_id, get_shingles(text)) for item_id, text in items]
    for doc_id, doc_shingles in (
        (doc_id, get_shingles(text)) for doc_id, text in texts
    ):
        for item_id, item_shingles in shingled_items:
            if (
                item_shingles
                and len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles), len(
                    item_shingles
                )


def create_benchmark_df(spark, *rows):
    return make_df(spark, "item_id long, text string", *rows)


def test_benchmark_leaks_match_reference_on_sample(spark, sample_dataset, sample_texts):
    items = collect_tuples(Dataset(spark, sample_dataset).table("benchmark"))
    expected = list(reference_matches(sample_texts.items(), items))
    assert expected
    assert (
        collect_tuples(benchmark_leaks(spark, sample_dataset).drop("containment"))
        == expected
    )


def test_finds_truncated_and_split_items_of_varying_length():
    rng = Random(3)
    items = [
        prose(seed, rng.choice([5, 6, 9, 14, 21, 37, 70, 300])) for seed in range(400)
    ]
    texts = []
    for seed, item in enumerate(items):
        words = item.split()
        words = words[: 4 + round((len(words) - 4) * rng.uniform(0.7, 0.95))]
        split_index = rng.randrange(len(words))
        head = " ".join(words[: split_index + 4])
        tail = " ".join(words[split_index:])
        texts.append(
            f"{prose(1000 + seed, 600)} {tail.upper()}, {prose(2000 + seed)}\n{head}"
        )

    index = ContainmentIndex(pa.array(items), 5, 0.8)
    expected = list(reference_matches(enumerate(texts), list(enumerate(items))))
    assert len(expected) > 200
    assert list(index.search(pa.array(texts))) == expected
    assert len(index.candidates(split_words(pa.array(texts)).folded())) < 2 * len(items)


def test_containment_threshold_is_inclusive(spark):
    item = "a b c d e f g h i"
    matches_df = find_contamination(
        create_documents_from_texts(spark, item[:-2], item[:-4]),
        create_benchmark_df(spark, (1, item)),
    )
    assert collect_tuples(matches_df) == [(0, 1, 4, 5, 0.8)]


@pytest.mark.parametrize("shard_bytes", [2_000, 2**20])
def test_handles_edge_case_documents_and_items_at_any_shard_size(
    spark, odd_docs, shard_bytes
):
    suffix = " ".join(dict(EDGE_CASE_ROWS)[7].split()[-12:])
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, prose(1)),
        (4, prose(2)),
        (4, prose(2)),
    ]
    rows += [(5, suffix), (6, prose(3))]
    benchmark_df = create_benchmark_df(spark, *rows)

    matches_df = find_contamination(
        odd_docs, benchmark_df, shard_bytes=shard_bytes
    ).drop("containment")
    assert collect_tuples(matches_df) == sort_rows(
        reference_matches(EDGE_CASE_ROWS, rows)
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df, shard_bytes=shard_bytes)
    assert clean_df.dtypes == odd_docs.dtypes
    assert values(clean_df, "doc_id") == [None, -9, 1, 2, 3, 5, 6, 8]


def test_empty_input_on_either_side_returns_no_matches(spark, no_docs):
    assert find_contamination(
        no_docs, create_benchmark_df(spark, (1, prose(1)))
    ).isEmpty()
    assert find_contamination(
        create_documents_from_texts(spark, prose(1)), create_benchmark_df(spark)
    ).isEmpty()
    assert find_contamination(
        create_documents_from_texts(spark, None),
        create_benchmark_df(spark, (1, prose(1))),
    ).isEmpty()
