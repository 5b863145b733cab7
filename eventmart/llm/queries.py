"""Queries that run each corpus operator on a full table from a dataset folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import (
    contamination,
    credentials,
    licenses,
    line_chunks,
    pieces,
    pii,
    pseudo_likelihood,
    quality,
    simhash,
    warc,
)
from eventmart.llm.documents import format_spans
from eventmart.llm.piece_lattice import Vocabulary
from eventmart.session import new_run_folder
from eventmart.sources.dataset import Dataset
from eventmart.sources.folders import HadoopFileSystem

PIECE_MODEL = "piece_bpe_32k.model"


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families declared in each document and their locations."""
    docs = _documents(spark, folder)
    return licenses.scan_licenses(docs, licenses.fit_license_classifier(docs))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document using a tagger bootstrapped on the corpus."""
    docs = _documents(spark, folder)
    pii_df = pii.find_personal_data(docs, pii.fit_tagger(pii.bootstrap_examples(docs)))
    return pii_df.select(
        "doc_id", *_span_summary(F.col("spans"), list(pii.BASE_PATTERNS))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a model trained on the full corpus."""
    docs = _documents(spark, folder)
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.train_masked_model(docs)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Assess quality, using documents labelled high-quality and not toxic as the trusted set."""
    docs = _documents(spark, folder)
    trusted = quality.select_trusted_documents(
        docs, Dataset(spark, folder).table("labels")
    )
    return quality.assess_quality(docs, *quality.fit_quality_model(docs, trusted))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and read back their inventory."""
    run_folder = new_run_folder(spark)
    archive_uri = HadoopFileSystem(spark, run_folder).uri(run_folder)
    warc.archive_pages(Dataset(spark, folder).table("pages"), archive_uri)
    return warc.archive_inventory(spark, archive_uri)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample distinct tokenizations of each document and decode them as a round-trip check."""
    return pieces.sample_segmentations(_documents(spark, folder), piece_vocabulary())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate line chunks from the documents, keeping the first occurrence."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs, count_column="n_removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect benchmark contamination, returning one row per document and matched item."""
    benchmark = Dataset(spark, folder).table("benchmark")
    return contamination.find_contamination(_documents(spark, folder), benchmark)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    scanned_df = credentials.scan_secrets(_documents(spark, folder), "doc_id", "source")
    secrets = F.col("secrets")
    return scanned_df.select(
        "doc_id",
        *_span_summary(
            secrets, [pattern.kind for pattern in credentials.BASE_PATTERNS]
        ),
        _count_of(secrets["verdict"], "live"),
        _count_of(secrets["verdict"], "example"),
        F.array_join(secrets["verdict"], ",").alias("verdicts"),
    )


def piece_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load ``PIECE_MODEL`` from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("documents")


def _span_summary(spans: Column, base_kinds: list[str]) -> list[Column]:
    """Return columns for base span counts by kind, the base spans' SHA-256 and all spans as text."""
    base_spans = F.filter(spans, lambda span: span.is_base)
    return [
        *(_count_of(base_spans["kind"], kind) for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _count_of(array_col: Column, value: str) -> Column:
    return (
        F.size(F.filter(array_col, lambda x: x == value))
        .cast("long")
        .alias(f"n_{value}")
    )
