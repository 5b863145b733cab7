"""Test secret spans against Python regexes, and ownership-based verdicts. All secrets are fake."""

import re
from hashlib import sha256
from random import Random

from eventmart.llm.credentials import scan_secrets
from eventmart.llm.queries import secret_findings
from tests.builders import make_df, collect_records, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)


def spans_by_hand(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, *rows):
    docs = make_df(spark, "doc_id long, text string, repo string, org string", *rows)
    return collect_records(scan_secrets(docs, "repo", "org").orderBy("doc_id"))


def base_spans(row):
    base_secrets = (secret for secret in row["secrets"] if secret["is_base"])
    return [(secret["kind"], secret["start"], secret["end"]) for secret in base_secrets]


def test_counts_and_digests_match_reference_on_sample(
    spark, sample_dataset, sample_texts
):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = spans_by_hand(text)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(serialized.encode()).hexdigest()))
    assert [
        row[:5] for row in collect_tuples(secret_findings(spark, sample_dataset))
    ] == expected


def test_base_spans_match_reference_on_random_fragments(spark):
    fragments = [
        "token",
        "SECRET",
        "api_key",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
    ]
    fragments += [
        "0123456789ab",
        "AKIA",
        "QWERTYUI",
        "token=",
        "secret: token = abcdefg",
    ]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    texts.append("token=abcdef " * 20_000)
    rows = run_secret_scan(
        spark, *((doc_id, text, "r", "o") for doc_id, text in enumerate(texts))
    )
    assert list(map(base_spans, rows)) == list(map(spans_by_hand, texts))


def test_example_verdict_depends_on_owner_count_not_repository_count(spark):
    locations_by_text = {
        "password=Zq8xT2mVw7Lp": [
            ("a", "ann"),
            ("b", "ann"),
            ("c", "ann"),
            ("c", "ann"),
        ],
        "password=Hn4cR9kYd3Bs": [("a", "ann"), ("a", "bob"), ("a", None)],
        "password=Jf6gW1uEo5Ca": [("a", "ann"), ("b", "bob")],
        "password=aaaaaaaabbbb": [("a", "ann")],
        "password=YOUR_KEY_HERE": [("a", "ann")],
        "password=Pd7sX3vNq9Gt": [(None, None), (None, None)],
    }
    rows = [
        (doc_id, text, *location)
        for doc_id, text in enumerate(locations_by_text)
        for location in locations_by_text[text]
    ]
    secrets_by_doc = {
        row["doc_id"]: row["secrets"][0] for row in run_secret_scan(spark, *rows)
    }
    actual = [
        (secret["verdict"], secret["n_repositories"], secret["n_owners"])
        for secret in secrets_by_doc.values()
    ]
    assert actual == [
        ("live", 3, 1),
        ("example", 3, 3),
        ("shared", 2, 2),
        ("weak", 1, 1),
        ("example", 1, 1),
        ("live", 1, 1),
    ]


def test_extended_patterns_add_only_live_secrets_not_already_detected(spark):
    texts = [
        "é ghp_Zq8xT2mVw7LpHn4cR9kYd3BsJf6gW1uE",
        "db://admin:Jf6gW1uEo5Ca@host",
        "Bearer Pd7sX3vNq9GtZq8xT2mV",
        "sign Hn4cR9kYd3BsJf6gW1uEo5CaPd7sX3vN",
        "token=Ab1Cd2Ef3Gh4Ij5Kl6Mn7Op8Qr9St0Uv",
    ]
    multi_owner_rows = [
        (9, "ghp_Mm3Nn4Oo5Pp6Qq7Rr8Ss", "docs", owner) for owner in "xyz"
    ]
    rows = run_secret_scan(
        spark,
        *((doc_id, text, "r", "o") for doc_id, text in enumerate(texts)),
        *multi_owner_rows,
    )
    assert [
        [(secret["kind"], secret["start"]) for secret in row["secrets"]] for row in rows
    ] == [
        [("vendor", 2)],
        [("url_password", 2)],
        [("bearer", 0)],
        [("opaque", 5)],
        [("assign", 0)],
        *[[]] * 3,
    ]


def test_preserves_per_row_spans_with_null_ids_and_duplicates(spark):
    first = "a token=abcdef token=ghijkl"
    second = "secret=mnopqr"
    rows = [(None, first), (None, second), (1, first), (1, first), (1, second)]
    results = run_secret_scan(
        spark, *((*row, f"r{i}", None) for i, row in enumerate(rows))
    )
    expected = sort_rows((doc_id, spans_by_hand(text)) for doc_id, text in rows)
    assert sort_rows((row["doc_id"], base_spans(row)) for row in results) == expected


def test_finds_no_secrets_in_edge_case_rows_or_empty_input(odd_docs, no_docs):
    expected = sort_rows((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)
    assert collect_tuples(scan_secrets(odd_docs, "value", "kind")) == expected
    assert scan_secrets(no_docs, "doc_id", "doc_id").isEmpty()
