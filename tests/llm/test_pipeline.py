"""Test pipeline stages on synthetic cases, edge-case rows, empty input and the sample dataset."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventmart.llm.pieces import decode_pieces
from eventmart.session import materialize
from tests.builders import make_df, collect_tuples, values
from tests.llm.corpus import create_documents_from_texts, prose

ITEM, PASSAGE = prose(901, 30), prose(902, 60)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels_df = make_df(
        spark, "doc_id long, quality int, toxic int", *((n, 1, 0) for n in range(7, 40))
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    benchmark_df = make_df(spark, "item_id long, text string", (1, ITEM))
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def run_pipeline_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_removes_expected_documents(spark, folder, vocabulary):
    original = prose(903, 3_000)
    texts = [
        prose(904, 400).replace(" ", " | "),
        f"{prose(905)}\n{PASSAGE}",
        f"{prose(906)}\n{PASSAGE}",
        original,
        original,
        f"{original} more",
        f"{prose(907)} {ITEM} {prose(908)}",
        *(prose(seed, 900) for seed in range(7, 40)),
    ]
    docs = create_documents_from_texts(spark, *texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    *filtered_dfs, tokens_df = run_pipeline_stages(spark, docs, folder)

    dropped_ids = [
        sorted(set(range(40)) - set(values(result, "doc_id")))
        for result in filtered_dfs
    ]
    assert dropped_ids == [[0], [0, 4], [0, 4, 5], [0, 4, 5, 6]]
    assert collect_tuples(filtered_dfs[-1].where("doc_id = 2")) == [
        (2, prose(906), len(prose(906)))
    ]
    decoded_df = tokens_df.select("doc_id", decode_pieces("ids", vocabulary)).distinct()
    assert collect_tuples(decoded_df) == collect_tuples(
        filtered_dfs[-1], "doc_id", "text"
    )


def test_all_stages_handle_edge_case_rows(spark, odd_docs, folder):
    tokens_df = run_pipeline_stages(spark, odd_docs, folder)[-1]
    assert values(tokens_df.where("rank = 1"), "doc_id") == [None, 4, 5, 5, 7]


def test_empty_input_produces_no_tokens(spark, no_docs, folder):
    assert run_pipeline_stages(spark, no_docs, folder)[-1].isEmpty()


def test_tokenizes_most_sample_documents(spark, sample_dataset, sample_texts):
    rows = collect_tuples(
        corpus_pipeline.run(spark, sample_dataset), "doc_id", "round_trip"
    )
    assert all(round_trip for _, round_trip in rows)
    assert 0.6 < len(set(rows)) / len(sample_texts) < 0.9
