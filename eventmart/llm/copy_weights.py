"""Downweight heavily duplicated texts so that they do not dominate corpus statistics.

Exact and near duplicates share most of their MinHashes, so the median frequency of a text's
MinHashes estimates the size of its duplicate group. Only values that occur in more than a given
share of rows are collected: fewer than ``MINHASHES / share``, regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.texts import Words, iter_blocks, map_texts, mix_hash64, split_words

SHINGLE_WORDS = 5
MINHASHES = 7
MAX_GROUP_SHARE = 0.002

# Maximum weight. Weights are integer-valued so that their sums do not depend on row order.
FULL_WEIGHT = 4096


@dataclass(frozen=True)
class CopyWeights:
    """MinHashes that occur in more than ``allowance`` rows, with their row counts."""

    allowance: float
    crowded: pd.Index
    holders: np.ndarray

    def of(self, words: Words, num_texts: int) -> np.ndarray:
        """Return the weight of each text. Texts shorter than one shingle get full weight."""
        group_sizes = np.ones(num_texts)
        if len(self.crowded):
            rows, minhashes = _compute_minhashes(words)
            counts = np.append(self.holders, 1)[
                self.crowded.get_indexer(minhashes.ravel())
            ]
            group_sizes[rows] = np.median(counts.reshape(minhashes.shape), axis=0)
        return np.ceil(FULL_WEIGHT * np.minimum(self.allowance / group_sizes, 1))


def find_copy_weights(
    docs: DataFrame, max_group_share: float = MAX_GROUP_SHARE
) -> CopyWeights:
    """Compute weights that cap a duplicate group at ``max_group_share`` of rows (at least one)."""
    if not 0 < max_group_share <= 1:
        raise ValueError("The share of a group must be above 0 and at most 1")

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            _, minhashes = _compute_minhashes(split_words(block["text"]))
            yield pa.record_batch([minhashes.ravel()], ["minhash"])

    max_group_size = max(max_group_share * docs.count(), 1)
    hash_counts = (
        map_texts(docs.select("text"), hash_batches, "minhash long")
        .groupBy("minhash")
        .count()
    )
    frequent_hashes, counts = (
        hash_counts.where(F.col("count") > max_group_size).toArrow().columns
    )
    return CopyWeights(
        max_group_size, pd.Index(frequent_hashes.to_numpy()), counts.to_numpy()
    )


def _compute_minhashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows with at least one shingle and their MinHashes for each permutation."""
    rows, hashes = words.ngrams(SHINGLE_WORDS)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    multipliers = mix_hash64(np.arange(1, MINHASHES + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    minhashes = np.array(
        [np.minimum.reduceat(hashes * mult, starts) for mult in multipliers]
    )
    return rows[starts], minhashes.view(np.int64)
