"""Detect short benchmark items in long documents using size-partitioned MinHash.

MinHash estimates Jaccard similarity, which is a poor proxy for containment when set sizes differ.
Following Zhu et al., "LSH Ensemble" (2016), items are partitioned by size, and each partition
derives its own threshold from the containment threshold. For the partition of items with up to
``u`` shingles, document signatures are computed over windows of ``u`` shingles. If a document
contains a fraction ``t`` of an item's ``q`` shingles, at any positions, each MinHash of the item
matches that of some window with probability at least ``t * q / (u + q - 1)``, regardless of
document length. Candidates with enough matching MinHashes are verified by exact shingle comparison.

Documents are scanned without a shuffle. The benchmark is split into size-bounded shards that are
broadcast, with one document scan per shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.measures import total
from eventmart.llm.documents import document_key
from eventmart.llm.texts import (
    Words,
    iter_blocks,
    map_texts,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from eventmart.operators.frames import union_all
from eventmart.operators.joins import materialize_lookup

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
PERMUTATIONS = 48

# Acceptable false negative rate of the MinHash filter for an item exactly at the threshold.
MISS_PROBABILITY = 1e-5

# Target size of a benchmark shard. Each item's size includes its text and its signature.
SHARD_BYTES = 32 * 2**20
SIGNATURE_BYTES = 16 * PERMUTATIONS


class SizePartition:
    """MinHash index for items whose distinct shingle count is in ``(width / 2, width]``."""

    def __init__(self, width: int, items: np.ndarray, signatures: np.ndarray) -> None:
        self.width = width
        self.tables = []
        for minhashes in signatures:
            values, counts = np.unique(minhashes, return_counts=True)
            self.tables.append(
                (
                    pd.Index(values),
                    lengths_to_offsets(counts),
                    items[np.argsort(minhashes)],
                )
            )

    def agreements(
        self, permutation: int, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window, item) pairs with matching MinHashes for the given permutation."""
        values, offsets, items = self.tables[permutation]
        buckets = values.get_indexer(minhashes)
        windows = np.flatnonzero(buckets >= 0)
        starts = offsets[buckets[windows]]
        counts = offsets[buckets[windows] + 1] - starts
        return np.repeat(windows, counts), items[concat_ranges(starts, counts)]


class ContainmentIndex:
    """Index of one benchmark shard, used to find its items in batches of documents."""

    def __init__(
        self, texts: pa.Array, shingle_words: int, min_containment: float
    ) -> None:
        self.shingle_words = shingle_words
        self.min_containment = min_containment
        self.words = split_words(texts).folded()
        self.multipliers = mix_hash64(
            np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)
        ) | np.uint64(1)

        rows, hashes = self.words.ngrams(shingle_words)
        items, starts = np.unique(rows, return_index=True)
        sizes = pd.Series(hashes).groupby(rows).nunique().to_numpy()
        widths = 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
        signatures = np.array(
            [np.minimum.reduceat(hashes * mult, starts) for mult in self.multipliers]
        )

        self.partitions: list[SizePartition] = []
        self.votes_needed = np.ones(len(texts), np.int64)
        for width in np.unique(widths).tolist():
            mask = widths == width
            self.partitions.append(
                SizePartition(width, items[mask], signatures[:, mask])
            )
            min_size = sizes[mask].min()
            match_prob = min_containment * min_size / (width + min_size - 1)
            self.votes_needed[items[mask]] = _min_signature_matches(match_prob)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield verified matches as (row, item, shared shingle count, item shingle count)."""
        words = split_words(texts).folded()
        for row, items in self.candidates(words).groupby("row")["item"]:
            doc_shingles = self._shingles(words, row)
            for item in items:
                item_shingles = self._shingles(self.words, item)
                shared_count = len(item_shingles & doc_shingles)
                if shared_count / len(item_shingles) >= self.min_containment:
                    yield row, item, shared_count, len(item_shingles)

    def candidates(self, words: Words) -> pd.DataFrame:
        """Return the (row, item) pairs that meet their partition's MinHash match threshold."""
        rows, hashes = words.ngrams(self.shingle_words)
        positions = np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows]
        # Widths are powers of two, so each partition's windows are unions of the previous one's.
        levels = []
        for partition in self.partitions:
            starts = np.flatnonzero(positions % partition.width == 0)
            rows, positions = rows[starts], positions[starts]
            levels.append((partition, starts, rows))

        item_count = max(len(self.votes_needed), 1)
        pair_keys = [np.empty(0, np.int64)]
        for permutation, multiplier in enumerate(self.multipliers):
            minhashes = hashes * multiplier
            for partition, starts, window_rows in levels:
                minhashes = np.minimum.reduceat(minhashes, starts)
                windows, items = partition.agreements(permutation, minhashes)
                pair_keys.append(np.unique(window_rows[windows] * item_count + items))
        pairs, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        rows, items = np.divmod(pairs, item_count)
        return pd.DataFrame({"row": rows, "item": items})[
            counts >= self.votes_needed[items]
        ]

    def _shingles(self, words: Words, row: int) -> set[tuple[str, ...]]:
        tokens = words.of_row(row).distinct.to_numpy(zero_copy_only=False)
        return set(
            zip(
                *(tokens[offset:] for offset in range(self.shingle_words)), strict=False
            )
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) it contains.

    Output columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their
    ratio ``containment``, which is at least ``min_containment`` (inclusive). Shingles are
    distinct word n-grams, compared ignoring case and punctuation.

    Documents and items that are null, empty or shorter than one shingle never match, and long
    ones are not truncated. IDs are passed through, so null IDs, duplicate IDs and duplicate rows
    each get their own matches. Other columns are ignored. The result is empty if either input is.
    """
    return _find_matches(
        docs, benchmark, shingle_words, min_containment, shard_bytes
    ).select(
        "document.doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination`, leaving all columns unchanged."""
    matches = _find_matches(
        docs, benchmark, shingle_words, min_containment, shard_bytes
    )
    contaminated = materialize_lookup(matches.select("document").distinct())
    return docs.join(
        contaminated, document_key(docs) == contaminated["document"], "left_anti"
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    min_containment: float,
    shard_bytes: int,
) -> DataFrame:
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    total_bytes = items.agg(total(F.octet_length("text") + SIGNATURE_BYTES)).first()[0]
    num_shards = max(math.ceil(total_bytes / shard_bytes), 1)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    keyed_docs = docs.select(document_key(docs).alias("document"), "text")
    return union_all(
        _search_shard(
            keyed_docs, items.where(shard_id == shard), shingle_words, min_containment
        )
        for shard in range(num_shards)
    )


def _search_shard(
    keyed_docs: DataFrame, items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Match documents against one shard. Spark broadcasts the index in the task closure."""
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index = ContainmentIndex(texts, shingle_words, min_containment)
    schema = keyed_docs.schema[:1].add(items.schema["item_id"])
    schema = schema.add("shared_shingles", "long").add("item_shingles", "long")

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            if matches := list(index.search(block["text"])):
                rows, item_rows, *counts = (
                    pa.array(column) for column in zip(*matches, strict=True)
                )
                columns = [
                    block["document"].take(rows),
                    item_ids.take(item_rows),
                    *counts,
                ]
                yield pa.record_batch(columns, schema.names)

    return map_texts(keyed_docs, search_batches, schema)


def _min_signature_matches(match_prob: float) -> int:
    """Return the highest match threshold that satisfies ``MISS_PROBABILITY``, floored at 1."""
    cdf = 0.0
    for hits in range(PERMUTATIONS):
        misses = PERMUTATIONS - hits
        cdf += (
            math.comb(PERMUTATIONS, hits)
            * match_prob**hits
            * (1 - match_prob) ** misses
        )
        if cdf > MISS_PROBABILITY:
            return max(hits, 1)
    return PERMUTATIONS
