"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(docs: DataFrame) -> Column:
    """Build a join key from the ID and text hash, so that null and duplicate IDs join correctly.

    Keys sort by ``doc_id``, nulls last. Rows with the same ID and text are the same document.
    """
    return F.struct(
        docs["doc_id"].isNull().alias("lacks_id"),
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` training rows by content hash, in a deterministic order.

    Rows are prefiltered so that the final sort only processes about ``2 * max_rows`` in total.
    """
    sample_key = F.pmod(F.xxhash64("*"), F.lit(2**53)) / 2**53
    prefiltered = df.where(sample_key < 2 * max_rows / max(df.count(), 1))
    return (
        prefiltered.withColumn("_draw", sample_key)
        .orderBy("_draw")
        .limit(max_rows)
        .drop("_draw")
    )


def sample_excerpts(docs: DataFrame, max_docs: int, max_chars: int) -> list[str]:
    """Sample one excerpt each from up to ``max_docs`` documents as classifier background text."""
    num_starts = F.greatest(F.length("text") - max_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id"), num_starts).cast("int") + 1
    excerpt = F.coalesce(F.substring("text", start, max_chars), F.lit("")).alias(
        "excerpt"
    )
    return (
        bounded_sample(docs.select("doc_id", excerpt), max_docs)
        .toArrow()["excerpt"]
        .to_pylist()
    )
