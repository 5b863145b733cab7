"""Detect license declarations in documents at the paragraph level.

A multinomial logistic regression over sparse word unigrams and bigrams assigns each paragraph a
license family or ``unknown``. It is trained on synthetic notices inserted into corpus excerpts,
with plain excerpts as negatives. A temperature and an ``unknown`` offset are then fitted on a
holdout set. A prediction is confirmed if the paragraph contains most of a template for that family.

Only the bounded training sample is collected to the driver, and texts are never shuffled.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from eventmart.llm.documents import sample_excerpts
from eventmart.llm.license_templates import (
    COPYRIGHT_LINE,
    DECLARATIONS,
    HARD_NEGATIVES,
    FAMILIES,
    PROPRIETARY,
    VERSIONS,
)
from eventmart.llm.texts import (
    Words,
    lengths_to_offsets,
    compute_text_column,
    split_words,
)

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *FAMILIES)

SAMPLE_DOCUMENTS = 1000
EXCERPT_CHARACTERS = 600
EXAMPLES_PER_FAMILY = 150
HOLDOUT_FRACTION = 0.2

ITERATIONS = 200
LEARNING_RATE = 1.0
WEIGHT_DECAY = 0.05

# When P(unknown) < 0.5 for a paragraph, report every family with at least this probability so
# that both parts of a dual license are included.
MIN_PROBABILITY = 0.1
MIN_SIMILARITY = 0.8

# Lines up to this length that do not end a sentence are treated as wrapped within a paragraph.
WRAP_COLUMNS = 100

FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "is_confirmed": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ParagraphClassifier:
    """Linear classifier whose ``weights`` have shape ``(len(CLASSES), len(ngrams))``."""

    ngrams: pd.Index
    weights: np.ndarray
    bias: np.ndarray

    def features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (paragraph, n-gram) index pairs for in-vocabulary n-grams."""
        rows, hashes = words.ngrams(1, 2)
        columns = self.ngrams.get_indexer(hashes)
        in_vocab = np.flatnonzero(columns >= 0)
        vocab_size = len(self.ngrams)
        return np.divmod(
            pd.unique(rows[in_vocab] * vocab_size + columns[in_vocab]), vocab_size
        )

    def logits(
        self, features: tuple[np.ndarray, np.ndarray], num_paragraphs: int
    ) -> np.ndarray:
        rows, columns = features
        sums = [
            np.bincount(rows, weights[columns], num_paragraphs)
            for weights in self.weights
        ]
        return np.array(sums) + self.bias[:, None]

    def probabilities(self, words: Words, num_paragraphs: int) -> np.ndarray:
        """Return class probabilities with shape ``(len(CLASSES), num_paragraphs)``."""
        return _softmax(self.logits(self.features(words), num_paragraphs))


def fit_license_classifier(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, seed: int = 0
) -> ParagraphClassifier:
    """Train and calibrate a classifier with up to ``sample_documents`` background excerpts."""
    excerpts = sample_excerpts(docs, sample_documents, EXCERPT_CHARACTERS)
    templates = _get_template_ngrams()
    background = [
        text
        for text, ngrams in zip(
            excerpts, _build_ngram_sets(excerpts, 1, 2), strict=True
        )
        if all(
            _max_template_containment(ngrams, family) < MIN_SIMILARITY
            for family in templates.values()
        )
    ]
    texts, labels = zip(*generate_labelled_paragraphs(background, seed), strict=True)
    class_ids = np.array([CLASSES.index(label) for label in labels])
    holdout_size = int(len(texts) * HOLDOUT_FRACTION)
    model = _fit_logistic_regression(texts[holdout_size:], class_ids[holdout_size:])
    return _calibrate_classifier(model, texts[:holdout_size], class_ids[:holdout_size])


def scan_licenses(docs: DataFrame, classifier: ParagraphClassifier) -> DataFrame:
    """Return ``doc_id``, ``family``, ``families`` and ``findings`` for each input row.

    Each finding has the ``start`` and exclusive ``end`` of its paragraph in code points, the
    predicted ``family`` and its ``probability``, the ``similarity`` to that family's nearest
    template, and ``is_confirmed``. ``families`` lists confirmed families in order of appearance.
    ``family`` is the most probable one, with ties broken by name descending, or ``unknown`` if
    there are none. Any other license takes precedence over ``proprietary``.

    Null or empty texts are ``unknown`` with no findings, and long texts are not truncated. Rows
    are classified by text only, so null or duplicate IDs have no effect. Other columns are
    ignored, and an empty input returns no rows.
    """
    templates = _get_template_ngrams()

    def scan_batch(texts: pa.Array) -> pa.Array:
        words, rows, starts, ends = _split_paragraphs(texts)
        probabilities = classifier.probabilities(words, len(rows))
        report_mask = (probabilities[1:] >= MIN_PROBABILITY) & (probabilities[0] < 0.5)
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for idx, class_id in np.argwhere(report_mask.T) + [0, 1]:
            ngrams = set(words.of_row(idx).ngrams(1, 2)[1].tolist())
            similarity = _max_template_containment(ngrams, templates[CLASSES[class_id]])
            result = (
                probabilities[class_id, idx],
                similarity,
                similarity >= MIN_SIMILARITY,
            )
            findings[rows[idx]].append(
                (starts[idx], ends[idx], CLASSES[class_id], *result)
            )
        return pa.array(findings, pa.list_(FINDING_TYPE))

    findings = compute_text_column(
        scan_batch, from_arrow_type(pa.list_(FINDING_TYPE)).simpleString()
    )
    confirmed = F.filter("findings", lambda finding: finding.is_confirmed)
    sort_keys = F.transform(
        confirmed, lambda x: F.struct(x.family != PROPRIETARY, x.probability, x.family)
    )
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id",
        F.coalesce(F.array_max(sort_keys)["family"], F.lit(UNKNOWN)).alias("family"),
        F.array_distinct(confirmed["family"]).alias("families"),
        "findings",
    )


def generate_labelled_paragraphs(
    background: Sequence[str], seed: int
) -> list[tuple[str, str]]:
    """Generate shuffled (paragraph, label) examples, some embedded in ``background`` text."""
    rng = random.Random(seed)

    def add_context(sentence: str) -> str:
        context = (
            rng.choice(background).split() if background and rng.random() < 0.4 else []
        )
        context.insert(rng.randint(0, len(context)), sentence)
        return " ".join(context)

    def generate_notice(label: str) -> str:
        names, wordings = FAMILIES[label]
        if rng.randrange(len(names) + len(wordings)) < len(names):
            text = rng.choice(DECLARATIONS).format(
                rng.choice(names) + rng.choice(VERSIONS)
            )
        else:
            words = rng.choice(wordings).split()
            text = " ".join(
                word for word in words if len(words) < 8 or rng.random() > 0.1
            )
        return f"{COPYRIGHT_LINE} {text}" if rng.random() < 0.1 else text

    # Long non-license text contains many words common in licenses, but in a different order.
    common_words = " ".join(HARD_NEGATIVES + DECLARATIONS).split()
    examples = [(text, UNKNOWN) for text in background]
    for _ in range(EXAMPLES_PER_FAMILY):
        examples += [(add_context(generate_notice(label)), label) for label in FAMILIES]
        examples += [
            (add_context(negative), UNKNOWN)
            for negative in ["", *rng.sample(HARD_NEGATIVES, 3)]
        ]
        examples.append(
            (" ".join(rng.sample(common_words, rng.randint(1, 60))), UNKNOWN)
        )
    rng.shuffle(examples)
    return examples


def _split_paragraphs(
    texts: pa.Array,
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return words by paragraph, plus each paragraph's source row and start and end offsets."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    rows = pc.list_parent_indices(split).to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    starts = lengths_to_offsets(lengths + 1)[:-1]
    starts -= starts[np.searchsorted(rows, rows)]

    last_character = pc.utf8_slice_codeunits(pc.ascii_rtrim(lines, " \t\r*#/"), -1)
    is_end = pc.is_in(last_character, pa.array(["", ".", "!", "?"])).to_numpy(
        zero_copy_only=False
    )
    is_end = is_end | (lengths > WRAP_COLUMNS) | np.append(np.diff(rows) > 0, True)
    line_to_paragraph = lengths_to_offsets(is_end)[:-1]
    last_line = np.flatnonzero(is_end)
    first_line = np.searchsorted(line_to_paragraph, np.arange(len(last_line)))
    words = split_words(lines).folded()
    paragraph_words = words._replace(rows=line_to_paragraph[words.rows])
    return (
        paragraph_words,
        rows[last_line],
        starts[first_line],
        starts[last_line] + lengths[last_line],
    )


def _fit_logistic_regression(
    texts: Sequence[str], class_ids: np.ndarray
) -> ParagraphClassifier:
    """Minimize L2-regularized log loss with full-batch AdaGrad, using notice n-grams as features."""
    notices = [text for text, _ in generate_labelled_paragraphs([], seed=0)]
    hashes, counts = np.unique(_tokenize(notices).ngrams(1, 2)[1], return_counts=True)
    ngrams = pd.Index(hashes[counts > 1])
    parameters = np.zeros((len(CLASSES), len(ngrams) + 1))
    model = ParagraphClassifier(ngrams, parameters[:, :-1], parameters[:, -1])
    features = rows, columns = model.features(_tokenize(texts))
    squared_grad_sum = np.ones_like(parameters)
    for _ in range(ITERATIONS):
        errors = _softmax(model.logits(features, len(texts)))
        errors[class_ids, np.arange(len(texts))] -= 1
        weight_grad = [
            np.bincount(columns, error[rows], len(ngrams)) for error in errors
        ]
        gradient = np.column_stack(
            [weight_grad + WEIGHT_DECAY * model.weights, errors.sum(axis=1)]
        )
        squared_grad_sum += gradient**2
        parameters -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def _calibrate_classifier(
    model: ParagraphClassifier, texts: Sequence[str], class_ids: np.ndarray
) -> ParagraphClassifier:
    """Grid-search a logit scale and an ``unknown`` offset to minimize holdout log loss."""
    logits = model.logits(model.features(_tokenize(texts)), len(texts))
    is_unknown = np.array(CLASSES) == UNKNOWN

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = _softmax(params[0] * logits + params[1] * is_unknown[:, None])
        return -np.log(probabilities[class_ids, np.arange(len(texts))]).sum()

    scale, shift = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-3, 3, 13)), key=log_loss
    )
    bias = scale * model.bias + shift * is_unknown
    return replace(model, weights=scale * model.weights, bias=bias)


def _get_template_ngrams() -> dict[str, list[set[int]]]:
    """Map each family to its templates' bigram sets, using unigrams for single-word templates."""
    templates = {}
    for label, (names, wordings) in FAMILIES.items():
        ngram_sets = zip(
            _build_ngram_sets(names + wordings, 2),
            _build_ngram_sets(names + wordings, 1),
            strict=True,
        )
        templates[label] = [bigrams or unigrams for bigrams, unigrams in ngram_sets]
    return templates


def _max_template_containment(ngrams: set[int], templates: list[set[int]]) -> float:
    return max(len(template & ngrams) / len(template) for template in templates)


def _build_ngram_sets(texts: Sequence[str], *orders: int) -> list[set[int]]:
    ngram_sets: list[set[int]] = [set() for _ in texts]
    rows, hashes = _tokenize(texts).ngrams(*orders)
    for row, ngram_hash in zip(rows.tolist(), hashes.tolist(), strict=True):
        ngram_sets[row].add(ngram_hash)
    return ngram_sets


def _tokenize(texts: Sequence[str]) -> Words:
    return split_words(pa.array(texts, pa.string())).folded()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
