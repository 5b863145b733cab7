"""Detect secrets and use corpus-wide owner counts to separate examples from live credentials.

A value shared by many owners was copied from documentation or a shared fixture. A high-entropy
value with a single owner, in any number of repositories, is probably live. Candidates are hashed
in the scan that extracts them, so no plaintext secret is stored or shuffled. Distinct repositories
and owners are counted in stages, each with map-side partial aggregation, to tolerate any skew by
value or owner. Only Spark built-in functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.documents import bind_once, document_key
from eventmart.operators.joins import join_summaries
from eventmart.session import materialize


class SecretPattern(NamedTuple):
    """Detection rule. Capture group ``group`` is the secret if it meets ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Matches are always reported, regardless of ownership.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Matches are reported only if classified as live.
EXTENDED_PATTERNS = (
    SecretPattern(
        "vendor", r"(?<![\w-])(?:gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_|AIza)[\w-]{16,}"
    ),
    SecretPattern("bearer", r"Bearer +([\w.+/=-]{16,})", group=1),
    SecretPattern("url_password", r"://[\w.%-]++:([\w.%+!$*=~-]{6,}+)@", group=1),
    SecretPattern(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{32})(?=[A-Za-z_+-]*+[0-9])(?=[0-9a-z_+-]*+[A-Z])[\w+-]++",
    ),
)

PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|your_|xxxx|123456"
MIN_ENTROPY_BITS = 3.0
EXAMPLE_OWNER_THRESHOLD = 3

FINDING_FIELDS = (
    "start",
    "rank",
    "end",
    "kind",
    "is_base",
    "verdict",
    "value_sha256",
    "n_repositories",
    "n_owners",
)


def scan_secrets(
    docs: DataFrame,
    repository_col: str,
    owner_col: str,
    min_example_owners: int = EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` per input row, with secrets ordered by start, then pattern.

    ``repository_col`` and ``owner_col`` name the document's provenance columns. Each secret has
    the ``kind``, ``start`` and exclusive ``end`` of its match in code points, ``is_base``,
    ``value_sha256``, the value's ``n_repositories`` and ``n_owners`` counts, and a verdict:

    - ``example``: it has at least ``min_example_owners`` owners or looks like a placeholder;
    - ``weak``: otherwise, if its entropy is too low for a generated key;
    - ``live``: otherwise, if it has a single owner, or ``shared`` if it has several.

    Null or empty texts have no secrets, and long texts are not truncated. Null owners count as
    one owner, and an owner's null repositories as one repository. Null IDs, duplicate IDs and
    duplicate rows each get the secrets in their text without inflating these counts. Other
    columns are ignored, and an empty input returns no rows.
    """
    candidates = materialize(_extract_candidates(docs, repository_col, owner_col))
    verdict = (
        F.when(
            F.col("is_placeholder") | (F.col("n_owners") >= min_example_owners),
            "example",
        )
        .when(F.col("entropy") < MIN_ENTROPY_BITS, "weak")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    enriched = join_summaries(
        _resolve_candidate_spans(candidates),
        _aggregate_ownership(candidates),
        "value_sha256",
        "mentions",
    )
    findings = enriched.withColumn("verdict", verdict).where(
        "is_base OR verdict = 'live'"
    )
    sorted_findings = F.sort_array(F.collect_list(F.struct(*FINDING_FIELDS)))
    doc_secrets = findings.groupBy("document").agg(
        F.transform(sorted_findings, lambda secret: secret.dropFields("rank")).alias(
            "secrets"
        )
    )
    all_docs = docs.select(document_key(docs).alias("document")).join(
        doc_secrets, "document", "left"
    )
    return all_docs.select(
        "document.doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _extract_candidates(
    docs: DataFrame, repository_col: str, owner_col: str
) -> DataFrame:
    """Return one row per match.

    Matches that are too short are kept with a null hash because later offsets depend on them.
    """
    rules = BASE_PATTERNS + EXTENDED_PATTERNS
    matches = F.concat(
        *(_extract_matches(docs["text"], rule, rank) for rank, rule in enumerate(rules))
    )
    value = F.col("value")
    return (
        docs.select(
            document_key(docs).alias("document"),
            docs[repository_col].alias("repository"),
            docs[owner_col].alias("owner"),
            F.inline(matches),
        )
        .withColumns(
            {
                "is_base": F.col("rank") < len(BASE_PATTERNS),
                "value_sha256": F.when(
                    F.length(value) >= F.col("min_length"), F.sha2(value, 256)
                ),
                "is_placeholder": value.rlike(PLACEHOLDER_PATTERN),
                "entropy": _entropy(value),
            }
        )
        .drop("value", "min_length")
    )


def _extract_matches(text: Column, rule: SecretPattern, rank: int) -> Column:
    """Extract one rule's matches, each with its end offset relative to the previous match's end."""

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda match, idx: F.struct(
                F.lit(rank).alias("rank"),
                F.lit(rule.kind).alias("kind"),
                F.lit(rule.min_length).alias("min_length"),
                idx.alias("ordinal"),
                (F.length(gaps[idx]) + F.length(match)).alias("advance"),
                F.length(match).alias("length"),
                F.regexp_extract(match, rule.pattern, rule.group).alias("value"),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, rule.pattern))
        return bind_once(
            gaps, lambda bound_gaps: build_match_structs(matches, bound_gaps)
        )

    return bind_once(F.regexp_extract_all(text, F.lit(rule.pattern), 0), with_gaps)


def _entropy(value: Column) -> Column:
    """Compute Shannon entropy in bits per character."""
    probabilities = F.transform(
        F.array_distinct(F.split(value, "")),
        lambda character: 1 - F.length(F.replace(value, character)) / F.length(value),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _resolve_candidate_spans(candidates: DataFrame) -> DataFrame:
    """Return valid candidates with offsets, dropping extended matches nested in an earlier span."""
    deduplicated = candidates.drop("repository", "owner").distinct()
    doc_window = Window.partitionBy("document")
    end = F.sum("advance").over(
        Window.partitionBy("document", "rank").orderBy("ordinal")
    )
    preceding_window = doc_window.orderBy("start", "rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        deduplicated.repartition("document")
        .withColumn("end", end)
        .where("value_sha256 IS NOT NULL")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("is_covered", F.max("end").over(preceding_window) >= F.col("end"))
        .where("is_base OR is_covered IS NOT TRUE")
    )


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count ``mentions``, distinct repositories and distinct owners for each value."""
    mentions = F.sum("mentions").alias("mentions")
    return (
        candidates.where("value_sha256 IS NOT NULL")
        .groupBy("value_sha256", "owner", "repository")
        .agg(F.count("*").alias("mentions"))
        .groupBy("value_sha256", "owner")
        .agg(mentions, F.count("*").alias("n_repositories"))
        .groupBy("value_sha256")
        .agg(
            mentions,
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
