"""Test the CRF against enumeration, patterns against reference regexes, and held-out tagging.

All personal data in these tests is synthetic.
"""

import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmart.llm import pii
from eventmart.llm.queries import personal_data
from eventmart.llm.segment_crf import Batch, SegmentModel, marginals
from tests.builders import make_df, collect_records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_documents_from_texts,
    prose,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "@",
    "b.c",
    "_",
    ".",
    "1",
    "1.2",
    "256",
    "007",
    " ",
    "-",
    "+1",
    "(",
    "é",
    "٣",
]
FRAGMENTS += ["4111111111111111", "5555555", "10.0.0.1"]

SEGMENTS = np.array([(0, 1), (0, 3), (1, 1), (1, 2), (2, 2), (3, 1), (3, 3), (5, 1)])


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def enumerate_segmentations(position=0):
    """Yield every labelling of six tokens as a list of (segment index or None, label) pairs."""
    if position == 6:
        yield []
        return
    steps = [(None, 0, 1)]
    for i in np.flatnonzero(SEGMENTS[:, 0] == position):
        steps += [(i, label, SEGMENTS[i, 1]) for label in (1, 2)]
    for segment, label, length in steps:
        yield from (
            [(segment, label), *rest]
            for rest in enumerate_segmentations(position + length)
        )


@pytest.fixture(scope="module")
def tagger(sample_docs):
    return pii.fit_tagger(pii.bootstrap_examples(sample_docs))


@pytest.mark.parametrize("seed", range(12))
def test_marginals_and_best_segmentation_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-1, 3, (len(SEGMENTS), 2))
    transitions = rng.normal(size=(3, 3))
    transitions[0, 0] = 0

    weighted_paths = []
    for steps in enumerate_segmentations():
        entities = [step for step in steps if step[1]]
        segment_mask = np.zeros_like(scores)
        transition_counts = np.zeros((3, 3))
        for segment, label in entities:
            segment_mask[segment, label - 1] = 1
        for transition in pairwise([0, *(label for _, label in steps), 0]):
            transition_counts[transition] += 1
        weight = np.exp(
            (segment_mask * scores).sum() + (transition_counts * transitions).sum()
        )
        weighted_paths.append((weight, entities, segment_mask, transition_counts))
    weights, entities, segment_mask, transition_counts = zip(
        *weighted_paths, strict=True
    )

    starts, lengths = SEGMENTS.T
    segment_marginals, transition_expectations = marginals(
        Batch(0 * starts, starts, lengths, None, None), scores, transitions
    )
    assert segment_marginals == pytest.approx(np.average(segment_mask, 0, weights))
    assert transition_expectations == pytest.approx(
        np.average(transition_counts, 0, weights)
    )

    model = SegmentModel(None, transitions)
    candidates = np.flatnonzero(model.can_win(scores))
    best = model.best_entities(
        starts[candidates], lengths[candidates], scores[candidates]
    )
    assert [(candidates[segment], label) for segment, label in best] == entities[
        np.argmax(weights)
    ]


@settings(max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert pii.find_base_spans(text) == list(reference_spans(text))


def test_tagger_has_high_exact_match_recall_and_precision_on_held_out_data(tagger):
    examples = list(
        pii.generate_synthetic_examples(
            [prose(seed, 12) for seed in range(200)], 600, seed=9
        )
    )
    tagged = pii.tag_entities([example.text for example in examples], tagger)
    gold = {(i, span) for i, example in enumerate(examples) for span in example.spans}
    predicted = {(i, span) for i, spans in enumerate(tagged) for span in spans}
    assert len(gold & predicted) / len(gold) > 0.95
    assert len(gold & predicted) / len(predicted) > 0.95


def test_tagger_detects_pii_missed_by_patterns_and_ignores_other_numbers(spark, tagger):
    text = (
        "😀 Ask Dr. Mara Quill at mara [at] example [dot] org or on (555) 010-4477 today.\n"
        "She was born on 3 March 1971 and lives at 12 Alder Street with a cat.\n"
        "Version 2.0.1 came out on 4 May 2020 and costs $1,250.00 per 10 seats, says x@example.org"
    )
    (row,) = collect_records(
        pii.find_personal_data(create_documents_from_texts(spark, text), tagger)
    )
    spans = (span.values() for span in row["spans"])
    assert [
        (kind, text[start:end], is_base) for kind, start, end, is_base in spans
    ] == [
        ("email", "mara [at] example [dot] org", False),
        ("email", "x@example.org", True),
        ("phone", "(555) 010-4477", False),
        ("birth_date", "3 March 1971", False),
        ("address", "12 Alder Street", False),
        ("person", "Mara Quill", False),
    ]


def test_tagger_learns_custom_format_from_annotated_rows(spark):
    rows = [
        (f"badge K/{n} and {n} more", [("national_id", 6, 11)]) for n in range(100, 400)
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    tagger = pii.fit_tagger(
        pii.sample_annotated_examples(make_df(spark, schema, *rows, (None, None)), 200)
    )
    assert pii.tag_entities(["my badge K/987 and 654"], tagger) == [
        [("national_id", 9, 14)]
    ]


def test_preserves_base_spans_and_does_not_flag_clean_texts_in_sample(
    spark, sample_dataset, sample_texts
):
    rows = collect_records(personal_data(spark, sample_dataset))
    assert len(rows) == len(sample_texts)
    for row in rows:
        text = sample_texts[row["doc_id"]]
        spans = list(reference_spans(text))
        serialized = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialized).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized) <= set(row["spans"].split(","))
        assert spans or re.search("[0-9]{16}", text) or not row["spans"]


def test_detects_pii_after_long_repetitive_prefix(spark, tagger):
    prefixes = "a" * 300_000, "1" * 300_000, "0" * 9_000 + ".1.1.256", "7, " * 30_000
    docs = create_documents_from_texts(
        spark, *(f"{prefix} x@y.zz" for prefix in prefixes)
    )
    rows = collect_records(pii.find_personal_data(docs, tagger))
    assert [row["spans"][0]["start"] for row in rows] == [
        len(prefix) + 1 for prefix in prefixes
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tagger):
    expected = sort_rows((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)
    assert collect_tuples(pii.find_personal_data(odd_docs, tagger)) == expected
    assert pii.find_personal_data(no_docs, tagger).isEmpty()
    assert [len(pii.bootstrap_examples(docs, 20)) for docs in (odd_docs, no_docs)] == [
        20,
        20,
    ]
