"""Score document quality by the n-gram likelihood ratio between trusted text and the corpus.

Word unigrams and bigrams are hashed into a fixed number of buckets and counted over all trusted
texts and over the whole corpus, as in Xie et al., "Data selection for language models via
importance resampling" (2023). A document's score is the mean log-likelihood ratio of its n-grams
between the two multinomials. Instead of resampling, a single threshold is applied to all documents.
It is set below the leave-one-out scores of the trusted texts.
Case is preserved and punctuation is tokenized, since all caps and decorative symbols indicate spam.

A heavily duplicated text would dominate the corpus distribution and be rejected regardless of its
quality. Every document is counted, but the total weight of each duplicate group is capped.

Texts are scanned but never shuffled. Tasks emit a few MinHashes per text and one count per bucket.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.copy_weights import FULL_WEIGHT, find_copy_weights
from eventmart.llm.texts import (
    Words,
    iter_blocks,
    map_texts,
    compute_text_column,
    split_words,
    hash_to_bucket,
)
from eventmart.operators.joins import materialize_lookup

BUCKET_BITS = 20
NGRAM_ORDERS = (1, 2)

# More buckets mean lower counts per bucket, so fewer duplicates are needed to dominate one.
MAX_GROUP_SHARE = 32 / 2**BUCKET_BITS

# Additive smoothing for each bucket's trusted count and its expected count under the corpus
# distribution. Shrinks the ratio of low-count buckets towards 1.
PSEUDO_COUNT = 2.0

# Quantile used as the lower bound of the trusted scores, to ignore the occasional mislabelled text.
LOW_QUANTILE = 0.001

# The threshold is the low quantile minus its distance from the median. The minimum margin (n-grams
# 10% less likely) applies when the trusted texts are too few or too similar to estimate a spread.
MIN_MARGIN = -math.log(0.9)

# Histogram bin width for trusted scores. Binning makes the quantiles independent of row order.
SCORE_STEP = 0.001

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ASSESSMENT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "base_failed boolean, kept boolean, score double",
    ]
)


class QualityModel(NamedTuple):
    log_ratios: np.ndarray
    min_score: float


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with ``quality`` 1 that are not labelled ``toxic``. Null means unlabelled."""
    trusted_ids = labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    return docs.join(materialize_lookup(trusted_ids), "doc_id", "left_semi")


def fit_quality_model(
    corpus: DataFrame,
    trusted: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    max_group_share: float = MAX_GROUP_SHARE,
) -> QualityModel:
    """Fit the log ratios (see :func:`fit_log_ratios`) and calibrate a threshold on trusted texts.

    Calibration uses all trusted texts with at least ``MIN_WORDS`` words, since shorter texts are
    rejected regardless of score. If there are none, the threshold is negative infinity.
    """
    observed, expected = _compute_bucket_counts(
        corpus, trusted, bucket_bits, max_group_share
    )
    return QualityModel(
        _compute_log_ratios(observed, expected),
        _compute_score_threshold(trusted, observed, expected),
    )


def fit_log_ratios(
    corpus: DataFrame,
    trusted: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    max_group_share: float = MAX_GROUP_SHARE,
) -> np.ndarray:
    """Return each n-gram bucket's log ratio of trusted to corpus relative frequency.

    In both inputs, the weight of an exact or near-duplicate group is capped at about
    ``max_group_share`` of the rows; a value of 1 weights all rows equally. With no trusted n-grams,
    all log ratios are 0 and only the base rules affect filtering.
    """
    return _compute_log_ratios(
        *_compute_bucket_counts(corpus, trusted, bucket_bits, max_group_share)
    )


def assess_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``score`` for each row.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``SYMBOLS``,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words in
    repeated trigrams. A text fails the base rules if it has fewer than 50 words or more than half
    of them are repeated. Otherwise it is kept if ``score >= min_score``.

    Null or empty text fails, with all counts and the score set to 0. Long texts are not truncated.
    Each row's result depends only on its text, even if its ID is null or duplicated. Other columns
    are ignored, and empty input returns no rows.
    """
    assessment = _build_assessment_column(log_ratios, min_score).alias("assessment")
    return docs.select("doc_id", assessment).select("doc_id", "assessment.*")


def drop_low_quality_documents(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float
) -> DataFrame:
    """Filter to the rows that pass :func:`assess_quality`, preserving all input columns."""
    return docs.where(_build_assessment_column(log_ratios, min_score)["kept"])


def _compute_bucket_counts(
    corpus: DataFrame, trusted: DataFrame, bucket_bits: int, max_group_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's trusted count and its expected count under the corpus distribution."""
    n_buckets = 2**bucket_bits

    def count_ngrams(docs: DataFrame, side: int) -> DataFrame:
        copy_weights = find_copy_weights(docs, max_group_share)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(n_buckets, np.int64)
            for block in iter_blocks(batches):
                words = split_words(block["text"])
                rows, hashes = words.punctuation_apart().ngrams(*NGRAM_ORDERS)
                ngram_weights = copy_weights.of(words, len(block)).astype(np.int64)[
                    rows
                ]
                np.add.at(totals, hash_to_bucket(hashes, bucket_bits), ngram_weights)
            nonzero_buckets = np.flatnonzero(totals)
            yield pa.record_batch(
                [nonzero_buckets, totals[nonzero_buckets]], ["bucket", "n"]
            )

        partial_df = map_texts(
            docs.select("text"), count_partition, "bucket long, n long"
        )
        return partial_df.withColumn("side", F.lit(side))

    combined_df = count_ngrams(corpus, 0).union(count_ngrams(trusted, 1))
    table = combined_df.groupBy("side", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, n_buckets))
    counts[table["side"].to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    corpus_counts, trusted_counts = counts / FULL_WEIGHT
    return trusted_counts, corpus_counts * trusted_counts.sum() / max(
        corpus_counts.sum(), 1
    )


def _compute_log_ratios(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.log((observed + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))


def _compute_score_threshold(
    trusted: DataFrame, observed: np.ndarray, expected: np.ndarray
) -> float:
    bucket_bits = len(observed).bit_length() - 1

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = split_words(block["text"])
            n_rows = len(block)
            rows, hashes = words.punctuation_apart().ngrams(*NGRAM_ORDERS)
            buckets = hash_to_bucket(hashes, bucket_bits)
            # Leave-one-out: a text's own n-grams would inflate its score over equally good texts.
            pair_codes, _ = pd.factorize(rows * len(observed) + buckets)
            other_counts = np.maximum(
                observed[buckets] - np.bincount(pair_codes)[pair_codes], 0
            )
            scores = _mean_per_row(
                rows, _compute_log_ratios(other_counts, expected[buckets]), n_rows
            )
            eligible = np.bincount(words.rows, minlength=n_rows) >= MIN_WORDS
            yield pa.record_batch(
                [(scores[eligible] // SCORE_STEP).astype(np.int64)], ["step"]
            )

    histogram_df = (
        map_texts(trusted.select("text"), score_partition, "step long")
        .groupBy("step")
        .count()
    )
    bins, counts = (
        column.to_numpy() for column in histogram_df.toArrow().sort_by("step").columns
    )
    if not len(bins):
        return -math.inf
    ranks = counts.sum() * np.array([LOW_QUANTILE, 0.5])
    low, median = SCORE_STEP * bins[np.searchsorted(counts.cumsum(), ranks)]
    return float(low - max(median - low, MIN_MARGIN))


def _mean_per_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    return np.bincount(rows, values, n_rows) / np.maximum(
        np.bincount(rows, minlength=n_rows), 1
    )


def _build_assessment_column(log_ratios: np.ndarray, min_score: float) -> Column:
    bucket_bits = len(log_ratios).bit_length() - 1

    def assess_texts(texts: pa.Array) -> pa.Array:
        words, n_rows = split_words(texts), len(texts)
        rows, hashes = words.punctuation_apart().ngrams(*NGRAM_ORDERS)
        score = _mean_per_row(
            rows, log_ratios[hash_to_bucket(hashes, bucket_bits)], n_rows
        )

        n_words = np.bincount(words.rows, minlength=n_rows)
        n_repeats = np.bincount(
            words.rows[_in_repeated_window(words)], minlength=n_rows
        )
        encoded = texts.cast(pa.large_binary()).to_pylist()
        surface_counts = np.array(
            [_count_surface_features(text) for text in encoded], np.int64
        ).reshape(-1, 3)
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeats > MAX_REPEAT_PERCENT * n_words
        )
        return pa.StructArray.from_arrays(
            [
                n_words,
                *surface_counts.T,
                n_repeats,
                failed,
                ~failed & (score >= min_score),
                score,
            ],
            [*COUNT_COLUMNS, "base_failed", "kept", "score"],
        )

    return compute_text_column(assess_texts, ASSESSMENT_SCHEMA)


def _count_surface_features(text: bytes) -> tuple[int, int, int]:
    """Count the code points in words, the symbols and the duplicate lines in UTF-8 text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, WHITE_SPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    trigrams = pd.DataFrame(
        {offset: words.codes[starts + offset] for offset in range(3)}
    )
    repeated = starts[
        trigrams.assign(row=words.rows[starts]).duplicated(keep=False).to_numpy()
    ]
    mask = np.zeros(len(words.rows), bool)
    mask[repeated[:, None] + np.arange(3)] = True
    return mask
