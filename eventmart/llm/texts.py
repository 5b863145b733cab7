"""Vectorized tokenization and n-gram hashing for use inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# Approximate amount of text a task processes at a time. A longer text gets its own block.
BLOCK_BYTES = 2**20

# Spark's default allows Arrow batches of up to 64 MB, held in both JVM and Python memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded tokens in order: token ``i`` is ``distinct[codes[i]]`` in ``rows[i]``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def distinct_hashes(self) -> np.ndarray:
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

    def of_row(self, row: int) -> "Words":
        """Return one row's tokens in order, with one dictionary entry per occurrence."""
        row_slice = slice(*np.searchsorted(self.rows, [row, row + 1]))
        codes = self.codes[row_slice]
        return Words(
            self.rows[row_slice], np.arange(len(codes)), self.distinct.take(codes)
        )

    def folded(self) -> "Words":
        """Lowercase tokens, strip non-alphanumeric characters and drop tokens left empty."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.distinct), r"[^\pL\pN]+", ""
        )
        is_nonempty = (byte_lengths(normalized) > 0)[self.codes]
        return Words(self.rows[is_nonempty], self.codes[is_nonempty], normalized)

    def punctuation_apart(self) -> "Words":
        """Split each run of non-alphanumeric characters into a separate token."""
        parts = split_words(
            pc.replace_substring_regex(self.distinct, r"[^\pL\pN]+", r" \0 ")
        )
        counts = np.bincount(parts.rows, minlength=len(self.distinct))
        indices = concat_ranges(
            lengths_to_offsets(counts)[self.codes], counts[self.codes]
        )
        return Words(
            np.repeat(self.rows, counts[self.codes]),
            parts.codes[indices],
            parts.distinct,
        )

    def ngrams(self, *orders: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of each n-gram, concatenated across ``orders``."""
        word_hashes = self.distinct_hashes()[self.codes]
        rows, hashes = [], []
        for order in orders:
            count = max(len(word_hashes) - order + 1, 0)
            ngram_hashes = word_hashes[:count]
            for offset in range(1, order):
                ngram_hashes = (
                    ngram_hashes * GOLDEN_RATIO_64
                    + word_hashes[offset : offset + count]
                )
            within_text = self.rows[:count] == self.rows[order - 1 :]
            rows.append(self.rows[:count][within_text])
            hashes.append(mix_hash64(ngram_hashes[within_text]))
        return np.concatenate(rows), np.concatenate(hashes)


def split_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonempty = (byte_lengths(encoded.dictionary) > 0)[codes]
    return Words(
        pc.list_parent_indices(token_lists).to_numpy()[is_nonempty],
        codes[is_nonempty],
        encoded.dictionary,
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so each bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``2 ** bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def block_slices(sizes: np.ndarray, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices that split rows of the given sizes into blocks of about ``block_bytes``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // block_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in blocks holding about ``block_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in block_slices(byte_lengths(batch["text"]), block_bytes):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a default batch size suited to rows containing full texts."""
    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def compute_text_column(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to blocks of ``text`` in an Arrow UDF, passing nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        slices = block_slices(byte_lengths(texts))
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    _set_default_batch_size(SparkSession.active())
    return F.arrow_udf(apply, result_type)(F.col("text").cast("string"))


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size for text processing unless the session already configures it."""
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_SIZE))
