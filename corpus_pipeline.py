"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the Spark session, the previous stage's output, and the dataset directory that
contains the ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns.
Empty input produces empty output. See the operator docstrings for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import contamination, line_chunks, pieces, quality, simhash
from eventmart.llm.queries import piece_vocabulary
from eventmart.session import IterationState
from eventmart.sources.dataset import Dataset

# Shuffles in upstream stages fill the executor heaps, leaving less memory for tokenization.
LATTICE_BLOCK_BYTES = 2**19


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, dataset_dir: str
) -> DataFrame:
    """Drop low-quality, repetitive, short, null and empty texts. Does not deduplicate rows."""
    trusted_docs = quality.select_trusted_documents(
        docs, Dataset(spark, dataset_dir).table("labels")
    )
    return quality.drop_low_quality_documents(
        docs, *quality.fit_quality_model(docs, trusted_docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, dataset_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and recompute ``n_chars``.

    Documents left with no words are dropped. Those that were already null or empty are kept.
    """
    deduped_docs = line_chunks.remove_repeated_chunks(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, dataset_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, dataset_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    return contamination.drop_contaminated(
        docs, Dataset(spark, dataset_dir).table("benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Sample distinct segmentations per row. Null or empty text yields one with no token ids."""
    return pieces.sample_segmentations(
        docs, piece_vocabulary(), lattice_bytes=LATTICE_BLOCK_BYTES
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet in the shared directory.

    Each checkpoint is deleted once the next is written, so at most two exist at a time.
    """
    docs = Dataset(spark, dataset_dir).table("documents")
    checkpoint = IterationState()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, dataset_dir))
    return docs
