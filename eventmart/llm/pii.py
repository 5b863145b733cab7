"""Detect PII using validated regex matches, plus a semi-Markov CRF for what they miss.

The patterns match standard e-mail addresses, IPv4 addresses, card numbers and international phone
numbers. The tagger scores whole candidate spans and jointly predicts their boundaries and kinds.
It adds obfuscated and national formats of the same kinds, as well as national IDs, bank accounts,
dates of birth, street addresses and names preceded by a context cue.

The tagger is trained on a bounded sample. Texts are then scanned in one pass with no shuffle.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from eventmart.llm.documents import bounded_sample, sample_excerpts
from eventmart.llm.pii_examples import (
    ENTITY_TEMPLATES,
    generate_hard_negative,
    generate_entity,
    generate_word,
)
from eventmart.llm.pii_segments import (
    ANCHOR_PATTERN,
    Segments,
    find_candidate_passages,
    luhn_sum,
)
from eventmart.llm.segment_crf import Batch, SegmentModel, fit_segment_model
from eventmart.llm.texts import compute_text_column

PII_KINDS = tuple(ENTITY_TEMPLATES)

# Group 1 captures the match. The fallback alternative consumes characters where no match can
# start, which keeps the scan linear without changing the results.
BASE_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

TRAINING_EXAMPLES = 3000
EXCERPT_CHARACTERS = 100
BATCH_EXAMPLES = 100
EPOCHS = 3

SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "is_base": pa.bool_()}
)


class Span(NamedTuple):
    """Offsets are in code points, and the end is exclusive."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    text: str
    spans: list[Span]


def find_personal_data(docs: DataFrame, tagger: SegmentModel) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each input row.

    Spans have ``kind``, ``start``, ``end`` and ``is_base`` fields, and are sorted by kind in
    ``PII_KINDS`` order, then by start. They include every span from :func:`find_base_spans`, plus
    tagger spans not contained in a base span. The tagger leaves tokens untagged on a tie.

    A null or empty text has no spans, and long texts are not truncated. Results depend only on
    the row's text, even for null or duplicate ids. Other columns are ignored, and empty input
    returns no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        rows = np.flatnonzero(pc.match_substring_regex(texts, ANCHOR_PATTERN))
        candidate_texts = texts.take(rows).to_pylist()
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, text, tagged_spans in zip(
            rows, candidate_texts, tag_entities(candidate_texts, tagger), strict=True
        ):
            spans[row] = _merge_spans(find_base_spans(text), tagged_spans)
        return pa.array(spans, pa.list_(SPAN_TYPE))

    spans_column = compute_text_column(
        detect_spans, from_arrow_type(pa.list_(SPAN_TYPE)).simpleString()
    )
    return docs.select("doc_id", spans_column.alias("spans"))


def find_base_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and _is_valid(kind, match[1])
    ]


def tag_entities(texts: Sequence[str], tagger: SegmentModel) -> list[list[Span]]:
    """Return the entity spans in each text's highest-scoring segmentation."""
    passages = [
        (row, *span)
        for row, text in enumerate(texts)
        for span in find_candidate_passages(text)
    ]
    segments = Segments([texts[row][start:end] for row, start, end in passages])
    candidates = []
    for start_tokens, length, features in segments.candidates():
        scores = tagger.scores(features)
        is_viable = tagger.can_win(scores)
        candidates.append(
            (
                start_tokens[is_viable],
                np.full(is_viable.sum(), length),
                scores[is_viable],
            )
        )
    start_tokens, lengths, scores = map(np.concatenate, zip(*candidates, strict=True))

    spans: list[list[Span]] = [[] for _ in texts]
    for segment, label in tagger.best_entities(start_tokens, lengths, scores):
        first_token = start_tokens[segment]
        last_token = start_tokens[segment] + lengths[segment] - 1
        row, passage_offset, _ = passages[segments.passages[first_token]]
        start, end = int(segments.starts[first_token]), int(segments.ends[last_token])
        spans[row].append(
            Span(PII_KINDS[label - 1], passage_offset + start, passage_offset + end)
        )
    return spans


def fit_tagger(examples: Sequence[Example], epochs: int = EPOCHS) -> SegmentModel:
    """Train on short labelled passages. Spans matching no candidate segment count as untagged."""
    batches = [
        _build_batch(examples[start : start + BATCH_EXAMPLES])
        for start in range(0, len(examples), BATCH_EXAMPLES)
    ]
    return fit_segment_model(batches, len(PII_KINDS), epochs)


def sample_annotated_examples(
    annotated_docs: DataFrame, count: int = TRAINING_EXAMPLES
) -> list[Example]:
    """Sample up to ``count`` examples from rows with ``text`` and ``spans`` (kind, start, end)."""
    sample = (
        bounded_sample(annotated_docs.select("text", "spans").dropna(), count)
        .toArrow()
        .to_pylist()
    )
    return [
        Example(
            row["text"], [Span(*map(span.get, Span._fields)) for span in row["spans"]]
        )
        for row in sample
    ]


def bootstrap_examples(
    docs: DataFrame, count: int = TRAINING_EXAMPLES, seed: int = 0
) -> list[Example]:
    """Generate ``count`` synthetic examples from excerpts of up to ``count`` unlabelled texts."""
    return list(
        generate_synthetic_examples(
            sample_excerpts(docs, count, EXCERPT_CHARACTERS), count, seed
        )
    )


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Insert synthetic entities and hard negatives into excerpts that contain neither."""
    rng = Random(seed)
    clean_excerpts = [
        text.split() for text in excerpts if not re.search(ANCHOR_PATTERN, text)
    ]
    for _ in range(count):
        words = (
            rng.choice(clean_excerpts) if clean_excerpts and rng.random() < 0.8 else []
        )
        words = words or [
            rng.choice((str, str, str.title))(generate_word(rng)) for _ in range(9)
        ]
        text, spans = "", []
        for _ in range(2):
            num_words = rng.randint(1 if text else 0, 3)
            text, words = (
                text + "".join(f"{word} " for word in words[:num_words]),
                words[num_words:],
            )
            if rng.random() < 0.4:
                text += generate_hard_negative(rng)
            else:
                kind = rng.choice(PII_KINDS)
                cue, value = generate_entity(kind, rng)
                text += f"{cue} {value}".lstrip()
                spans.append(Span(kind, len(text) - len(value), len(text)))
            text += rng.choice((" ", " ", " ", " ", ", ", ". ", "! ", "\n"))
        yield Example(text + " ".join(words[:2]), spans)


def _is_valid(kind: str, value: str) -> bool:
    digits = re.sub(r"[^0-9]", "", value)
    match kind:
        case "ip":
            octets = [octet.lstrip("0") for octet in value.split(".")]
            return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        case "card":
            return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 8 <= len(digits) <= 15
    return True


def _merge_spans(base_spans: list[Span], tagged_spans: list[Span]) -> list[tuple]:
    base_intervals = sorted((span.start, span.end) for span in base_spans)
    running_max_ends = list(
        accumulate((end for _, end in base_intervals), max, initial=0)
    )
    new_spans = [
        span
        for span in tagged_spans
        if span.end > running_max_ends[bisect_left(base_intervals, (span.start + 1,))]
    ]
    spans = [(*span, True) for span in base_spans] + [
        (*span, False) for span in new_spans
    ]
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), *span[1:]))


def _build_batch(examples: Sequence[Example]) -> Batch:
    segments = Segments([example.text for example in examples])
    candidates = list(segments.candidates())
    start_tokens = np.concatenate([start_tokens for start_tokens, _, _ in candidates])
    lengths = np.concatenate(
        [np.full(len(start_tokens), length) for start_tokens, length, _ in candidates]
    )
    rows = segments.passages[start_tokens]
    gold_labels = {
        (row, span.start, span.end): PII_KINDS.index(span.kind) + 1
        for row, example in enumerate(examples)
        for span in example.spans
    }
    span_keys = np.column_stack(
        [rows, segments.starts[start_tokens], segments.ends[start_tokens + lengths - 1]]
    )
    labels = np.array(
        [gold_labels.get(tuple(key), 0) for key in span_keys.tolist()], int
    )
    relative_starts = start_tokens - np.searchsorted(segments.passages, rows)
    return Batch(
        rows,
        relative_starts,
        lengths,
        np.hstack([features for *_, features in candidates]),
        labels,
    )
