"""Synthetic documents for the tests."""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "lines",
    "changed",
    "hash",
    "first",
    "size",
    "count",
    "content",
    "chunks",
    "fingerprint",
    "leads",
    "score",
    "kept",
    "assessment",
    "spans",
    "findings",
    "seed",
    "ids",
    "kind",
    "rank",
    "value",
    "owner",
    "item_id",
    "payload",
    "headers",
    "response_id",
    "_draw",
)


def prose(seed: int, words: int = 80, per_line: int | None = None) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = Random(seed)
    word_ids = (int(2000 ** rng.random()) for _ in range(words))
    tokens = [
        "".join(string.ascii_lowercase[int(d)] + "o" for d in str(n)) for n in word_ids
    ]
    step = per_line or max(words, 1)
    return "\n".join(
        " ".join(tokens[start : start + step]) for start in range(0, words, step)
    )


EDGE_CASE_ROWS = (
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f\n"),
    (None, prose(1)),
    (None, None),
    (4, prose(2, per_line=9)),
    (4, prose(2, per_line=9)),
    (5, prose(3)),
    (5, prose(4)),
    (6, "Élan\N{NO-BREAK SPACE}ΣΑΣ 😀\x00\x1c 漢字 ▁x y \x85"),
    (7, prose(5, 150_000, per_line=12)),
    (8, "x" * 5_000),
    (-9, "one"),
)


def create_documents_df(
    spark: SparkSession, *rows: tuple[int | None, str | None]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", *rows)


def create_documents_from_texts(spark: SparkSession, *texts: str | None) -> DataFrame:
    return create_documents_df(spark, *enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "a.b")})


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
