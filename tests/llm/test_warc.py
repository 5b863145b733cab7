"""Tests for WARC round trips, third-party file compatibility and predicate pushdown."""

import gzip
from base64 import b32encode
from hashlib import sha1
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import datasource

from eventmart.llm.queries import archived_pages
from eventmart.llm.warc import archive_inventory, archive_pages
from eventmart.llm.warc_format import encode_record
from eventmart.llm.warc_source import WarcReader, WarcWriter, read_warc
from eventmart.specs import load_spec_sql
from tests.builders import make_df, collect_records, collect_tuples
from tests.comparing import assert_matches_sql
from tests.llm.corpus import sort_rows, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = pa.schema(
    {"record_type": pa.string(), "target_uri": pa.string(), "payload": pa.binary()}
)

UNCOMPRESSED_RECORDS = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.test/\r\n more\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\n\r\n\r\n\r\n\r\n",
)


def read_directly(path, *filters):
    reader = WarcReader(str(path), RECORD_SCHEMA)
    assert reader.pushFilters(list(filters)) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def make_warc_record(record_type, uri=None, block=b""):
    return encode_record([("WARC-Type", record_type), ("WARC-Target-URI", uri)], block)


def test_archived_pages_match_reference_sql(spark, sample_dataset):
    sql = load_spec_sql("eventmart.llm", "archived_pages")
    assert_matches_sql(archived_pages(spark, sample_dataset), sql, sample_dataset)


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    # The second payload and its URL deliberately mimic WARC record syntax.
    large_html = "<p>é😀</p>" * 300_000
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None, 2),
        (2, "", "", None),
        (3, "http://a.test/\r\nWARC-Type: revisit", warc_like_text, None),
        (None, "u", large_html, 5),
        (4, "u", large_html, 5),
        (5, "u", large_html, None),
        (5, "v", large_html, None),
        (5, "w", "other", None),
        (None, "u", "alone", None),
    ]
    pages = with_clashing_columns(
        make_df(spark, PAGE_SCHEMA, *(row[:3] for row in rows))
    )
    archive_pages(pages, str(tmp_path))

    expected = []
    for page_id, _, html, refers_to in rows:
        payload = (html or "").encode()
        digest = b32encode(sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        expected.append((page_id, len(payload), digest, record_type, refers_to, True))
    assert collect_tuples(
        archive_inventory(spark, str(tmp_path)).drop("target_uri")
    ) == sort_rows(expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert decompressed.count(large_html.encode()) == 2


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = make_df(
        spark,
        PAGE_SCHEMA,
        *((page_id, "u", html) for page_id, html in enumerate(["ab", "abc"] * 2)),
    )
    archive_pages(pages, str(tmp_path), min_revisit_bytes=3)
    assert sorted(payload for *_, payload in read_directly(tmp_path)) == [
        b"",
        b"ab",
        b"ab",
        b"abc",
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_df(spark, PAGE_SCHEMA), str(tmp_path / "new"))
    assert archive_inventory(spark, str(tmp_path / "new")).isEmpty()


@pytest.mark.parametrize(
    "content",
    [
        b"".join(UNCOMPRESSED_RECORDS),
        gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
        b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    ],
    ids=["plain", "one member", "a member per record"],
)
def test_reads_third_party_warc_files(tmp_path, content):
    (tmp_path / "a").write_bytes(content)
    response = "response", "http://a.test/ more", b"\r\n\r\n"
    assert read_directly(tmp_path / "a") == [("warcinfo", None, b"abc"), response]
    assert read_directly(
        tmp_path, datasource.EqualTo(("record_type",), "response")
    ) == [response]


@pytest.mark.parametrize(
    "content",
    [UNCOMPRESSED_RECORDS[0][:-5], make_warc_record("resource")[:-1], b"<html>"],
)
def test_corrupt_file_raises_even_when_records_are_filtered_out(tmp_path, content):
    (tmp_path / "a").write_bytes(content)
    with pytest.raises(ValueError):
        read_directly(tmp_path, datasource.IsNull(("record_type",)))


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    # The checksum of this record is corrupted on purpose.
    corrupt_record = make_warc_record("resource", block=Random(1).randbytes(50_000))[
        :-8
    ] + bytes(8)
    (tmp_path / "a").write_bytes(
        corrupt_record + make_warc_record("metadata", block=b"kept")
    )

    predicate = datasource.Not(datasource.In(("record_type",), ("resource",)))
    assert read_directly(tmp_path, predicate) == [("metadata", None, b"kept")]
    with pytest.raises(Exception, match="incorrect data check"):
        read_directly(tmp_path)


def test_files_are_bin_packed_by_size_and_pruned_by_name(tmp_path):
    for name, size in {
        "a": 90,
        "b": 60,
        "c": 30,
        "d": 10,
        "e": 300,
        "_f": 1,
        ".g": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(str(tmp_path), RECORD_SCHEMA, partition_bytes=100)
    reader.pushFilters([datasource.Not(datasource.StringEndsWith(("file",), "/e"))])
    names = [
        "".join(path[-1] for path in partition.value)
        for partition in reader.partitions()
    ]
    assert names == ["a", "bcd"]


def test_only_committed_task_attempt_is_visible(tmp_path):
    headers = pa.array(
        [[("WARC-Type", "resource")]] * 3, pa.map_(pa.string(), pa.string())
    )
    batch = pa.record_batch(
        {"headers": headers, "http_headers": [None] * 3, "payload": [b"x"] * 3}
    )
    writer = WarcWriter(str(tmp_path), file_bytes=1)
    _ = writer.write(iter([batch]))
    commit_message = writer.write(iter([batch]))
    assert read_directly(tmp_path) == []
    writer.commit([commit_message])
    assert len(commit_message.names) == len(read_directly(tmp_path)) == 3


def test_pushed_predicates_match_spark_filters_and_do_not_leak_across_queries(
    spark, tmp_path, capsys
):
    uris = "http://a.test/", "https://b.test/x", None
    record_types = "request", "response"
    members = (
        make_warc_record(record_type, uri, b"xy")
        for record_type in record_types
        for uri in uris
    )
    (tmp_path / "a").write_bytes(b"".join(members))
    columns = "record_type", "target_uri", "content_length", "payload"
    archive_df = read_warc(spark, str(tmp_path), columns)
    reference_df = spark.createDataFrame(collect_records(archive_df), archive_df.schema)

    for condition in (
        "record_type = 'response' AND target_uri NOT LIKE 'https%' AND content_length >= 2",
        "target_uri IS NULL AND record_type IN ('request', NULL) AND length(payload) = 2",
        "true",
    ):
        assert collect_tuples(archive_df.where(condition)) == collect_tuples(
            reference_df.where(condition)
        )
    archive_df.where("record_type = 'response'").explain()
    assert "Filter " not in capsys.readouterr().out


def test_arbitrary_header_columns_support_predicate_pushdown(spark, tmp_path):
    def make_response(ip_address, status, body):
        headers = [
            ("WARC-IP-Address", ip_address),
            ("Content-Type", "application/http"),
        ]
        http_headers = b"HTTP/1.1 %d\r\nContent-Encoding: gzip\r\n\r\n" % status
        return encode_record(headers, http_headers + gzip.compress(body))

    # The checksum of this record is corrupted on purpose. The IP addresses are placeholders.
    corrupt_record = make_response(None, 200, Random(1).randbytes(50_000))[:-8] + bytes(
        8
    )
    valid_records = make_response("192.0.2.1", 200, "é".encode()) + make_response(
        "192.0.2.2", 404, b"gone"
    )
    (tmp_path / "a").write_bytes(corrupt_record + valid_records)

    pages = read_warc(spark, str(tmp_path), ["warc_ip_address", "http_status", "text"])
    filtered_df = pages.where("warc_ip_address LIKE '192.%' AND http_status = 200")
    assert collect_tuples(filtered_df) == [("192.0.2.1", 200, "é")]
