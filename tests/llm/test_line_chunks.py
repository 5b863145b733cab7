"""Test chunk deduplication against a sequential reference implementation."""

from itertools import accumulate, pairwise
from random import Random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventmart.llm import line_chunks
from eventmart.llm.line_chunks import remove_repeated_chunks
from eventmart.llm.queries import deduplicated_lines
from eventmart.operators import joins
from eventmart.session import overridden
from tests.builders import collect_tuples
from tests.llm.corpus import (
    WORD_PATTERN,
    create_documents_df,
    create_documents_from_texts,
    prose,
)


def reference_chunks(lines):
    hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        (curr ^ prev << 1) % 2**64 ^ 2**63 for prev, curr in pairwise([0, *hashes])
    ]
    candidates = range(2, len(lines) - 1)
    boundaries = [
        i
        for i in candidates
        if rolling_hashes[i - 1] < min(rolling_hashes[i - 2], rolling_hashes[i])
    ]
    chunks = [range(*bounds) for bounds in pairwise([0, *boundaries, len(lines)])]
    yield from (
        chunk
        for chunk in chunks
        if sum(bool(WORD_PATTERN.search(lines[i])) for i in chunk) > 1
    )
    word_counts = [len(WORD_PATTERN.findall(line)) for line in lines]
    non_blank_indices = [i for i, count in enumerate(word_counts) if count]
    yield from (range(first, last + 1) for first, last in pairwise(non_blank_indices))
    for i in non_blank_indices:
        for scan_indices in (range(i, len(lines)), range(i, -1, -1)):
            running_totals = enumerate(
                accumulate(word_counts[j] for j in scan_indices), 1
            )
            yield sorted(
                scan_indices[
                    : next((size for size, total in running_totals if total > 50), 0)
                ]
            )


def reference_cleaned_documents(texts):
    seen = set()
    for doc_id, text in texts:
        lines, removed = text.split("\n"), set()
        for chunk in sorted(set(map(tuple, reference_chunks(lines)))):
            content = tuple(lines[i] for i in chunk)
            removed.update(chunk if content in seen else ())
            seen.add(content)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def test_deduplication_matches_reference_on_sample(spark, sample_dataset, sample_texts):
    cleaned = collect_tuples(deduplicated_lines(spark, sample_dataset))
    assert [row[:2] for row in cleaned] == list(
        reference_cleaned_documents(sample_texts.items())
    )
    assert all(
        (removed > 0) == (text != sample_texts[doc_id])
        for doc_id, text, removed in cleaned
    )

    original_lines = {
        line for text in sample_texts.values() for line in text.split("\n")
    }
    assert original_lines <= {
        line for _, text, _ in cleaned for line in text.split("\n")
    }


def test_removes_entire_duplicate_passage_at_any_offset_and_line_length(spark):
    passages = [prose(1, 480, 8), prose(2, 51, 20), prose(3, 51, 1), prose(4, 61, 60)]
    passages.append(prose(5, 60, 15).replace("\n", "\n\n \n"))
    contexts = [
        (prose(100 + n, 8 + 8 * n, per_line=8), prose(200 + n, 8)) for n in range(30)
    ]
    texts = [
        f"{head}\n{passages[n % 5]}\n{tail}" for n, (head, tail) in enumerate(contexts)
    ]
    cleaned = [
        text
        for _, text in collect_tuples(
            remove_repeated_chunks(create_documents_from_texts(spark, *texts))
        )
    ]
    assert cleaned == texts[:5] + ["\n".join(context) for context in contexts[5:]]


def test_removes_short_duplicate_block_regardless_of_chunk_boundaries(spark):
    blocks = "Thanks for reading.\nShare this.", "Home\n\nAbout\n \nContact"
    contexts = [
        (prose(100 + n, 8 + 8 * n, per_line=8), prose(200 + n, 8)) for n in range(30)
    ]
    texts = [
        f"{head}\n{blocks[n % 2]}\n{tail}" for n, (head, tail) in enumerate(contexts)
    ]
    cleaned = [
        text
        for _, text in collect_tuples(
            remove_repeated_chunks(create_documents_from_texts(spark, *texts))
        )
    ]
    assert cleaned == texts[:2] + ["\n".join(context) for context in contexts[2:]]


def test_content_defined_chunking_alone_removes_most_of_passage_at_any_offset(
    spark, monkeypatch
):
    monkeypatch.setattr(
        line_chunks, "_passages", lambda *_: F.array().cast("array<long>")
    )
    passage = prose(0, 480, per_line=8)
    texts = [
        f"{prose(n, 8 * n, per_line=8)}\n{passage}\n{prose(-n - 99, 8)}"
        for n in range(1, 7)
    ]
    docs = create_documents_from_texts(spark, *texts)
    cleaned = [
        text
        for _, text in collect_tuples(remove_repeated_chunks(docs, passage_words=1_000))
    ]

    assert cleaned[0] == texts[0]
    for before, after in zip(texts[1:], cleaned[1:], strict=True):
        removed_lines = set(before.split("\n")) - set(after.split("\n"))
        assert removed_lines <= set(passage.split("\n")) and len(removed_lines) >= 50


def test_deduplication_matches_reference_on_texts_from_small_line_pool(spark):
    rng = Random(1)
    line_pool = [
        "",
        " ",
        *(prose(n_words, n_words) for n_words in (1, 2, 9, 20, 25, 26, 50, 51, 70)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(150)
    ]
    cleaned_df = remove_repeated_chunks(create_documents_from_texts(spark, *texts))
    assert collect_tuples(cleaned_df) == list(
        reference_cleaned_documents(enumerate(texts))
    )


def test_compares_each_line_of_long_duplicate_only_once(spark):
    text = prose(1, 60_000, per_line=6)
    chunks = collect_tuples(
        line_chunks.find_repeated_chunks(
            create_documents_from_texts(spark, text, text)
        ),
        "size",
    )
    assert sum(size for (size,) in chunks) == 10_000


def test_removes_long_duplicate_line_but_keeps_short_and_blank_lines(spark):
    long_line, short_line = prose(1, 51), prose(2, 50)
    texts = (
        f"a\n{long_line}",
        f"b\n{long_line}\nc",
        f"d\n{short_line}",
        f"e\n{short_line}",
        "\n\nf\n",
        "\n\nf\n",
    )
    cleaned = collect_tuples(
        remove_repeated_chunks(create_documents_from_texts(spark, *texts))
    )
    assert [text for _, text in cleaned] == [texts[0], "b\nc", *texts[2:]]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_chunk_hash", lambda _: F.lit(0))
    texts = [prose(seed % 4, 90, per_line=6) for seed in range(6)]
    cleaned_df = remove_repeated_chunks(create_documents_from_texts(spark, *texts))
    assert collect_tuples(cleaned_df) == list(enumerate([*texts[:4], "", ""]))


def test_drops_emptied_duplicates_and_keeps_lowest_id_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda _: False)
    text = prose(1, per_line=7)
    duplicates = ((doc_id, text) for doc_id in range(300, 2, -1))
    docs = create_documents_df(spark, (None, text), *duplicates, (1, ""))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_tuples(remove_repeated_chunks(docs, drop_emptied=True)) == [
            (1, ""),
            (3, text),
        ]


def test_removes_duplicate_chunks_within_single_document(spark):
    text = "\n".join([prose(1, 120, per_line=6)] * 3)
    cleaned = collect_tuples(
        remove_repeated_chunks(create_documents_from_texts(spark, text))
    )
    assert cleaned == list(reference_cleaned_documents([(0, text)]))
    assert len(cleaned[0][1]) < len(text) / 2


def test_edge_case_rows_without_duplicate_chunks_are_unchanged(odd_docs):
    cleaned_df = remove_repeated_chunks(odd_docs, drop_emptied=True)
    assert cleaned_df.dtypes == odd_docs.dtypes
    assert collect_tuples(cleaned_df) == collect_tuples(odd_docs)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_chunks(no_docs).isEmpty()
