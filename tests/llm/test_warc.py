"""Tests for WARC round trips and corruption detection. All pages and corrupt records here are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from graftline.llm import queries
from graftline.llm.warc import (
    encode_record,
    list_archives,
    read_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.compare import collect_sorted_tuples

DATE = "2026-01-31T12:00:00Z"
SCHEMA = "page_id BIGINT, url STRING, html STRING, payload INT"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, payload=b"<p>hello</p>"):
    return encode_record(
        {
            "page_id": page_id,
            "url": None,
            "payload": payload,
            "content": b"",
            "refers_to": None,
        },
        DATE,
    )


def test_pages_round_trip_and_duplicate_payloads_refer_to_lowest_id(
    spark, frame, tmp_path
):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b é"
    large_html = random.Random(0).randbytes(10**6).hex()
    pages = [
        (5, "http://a.example/", warc_like_html),
        (2, "http://b.example/é \r\nWARC-Type: x", warc_like_html),
        (3, None, None),
    ]
    pages += [
        (4, "", ""),
        (6, "u", large_html),
        (7, "u", "twice"),
        (7, "u", "twice"),
        (None, "u", "twice"),
        (-1, "u", "x"),
    ]
    archives_df = write_archives(
        frame(SCHEMA, *pages).coalesce(1),
        str(tmp_path / "a b"),
        DATE,
        archive_bytes=900,
    )
    assert (
        collect_sorted_tuples(archives_df)
        == collect_sorted_tuples(list_archives(spark, str(tmp_path / "a b")))
        and archives_df.count() > 1
    )
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    expected = []
    for page_id, _, html in sorted(pages, key=lambda page: page[0] or -9):
        data = (html or "").encode()
        refers_to = {5: 2, 4: 3}.get(page_id)
        record_type, payload = ("revisit", None) if refers_to else ("response", data)
        expected.append(
            (page_id, record_type, refers_to, len(data), sha1(data), payload)
        )
    assert collect_sorted_tuples(read_archives(archives_df), *columns) == expected
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "a b").iterdir()
    )
    assert b"URI: http://b.example/%C3%A9%20%0D%0AWARC-Type:%20x\r\n" in decompressed


def test_revisits_reference_original_response_and_resolve_to_its_payload(
    frame, tmp_path
):
    pages = [
        (
            page_id,
            f"http://site.example/{page_id}",
            "same" if page_id % 3 else f"own {page_id}",
        )
        for page_id in range(30)
    ]
    pages += [(1, "http://site.example/1", "same"), (40, None, None), (41, "u", "")]
    records_df = read_archives(
        write_archives(frame(SCHEMA, *pages), str(tmp_path / "archives"), DATE)
    )
    targets = set(collect_sorted_tuples(records_df, "refers_to", "refers_to_url"))
    assert targets == {(None, None), (1, "http://site.example/1"), (40, "about:blank")}
    expected = sorted((page_id, (html or "").encode()) for page_id, _, html in pages)
    assert (
        collect_sorted_tuples(resolve_revisits(records_df), "page_id", "payload")
        == expected
    )
    assert collect_sorted_tuples(
        resolve_revisits(records_df.filter("page_id = 2")), "page_id", "payload"
    ) == [(2, None)]


def test_small_payloads_skip_deduplication_and_empty_input_writes_no_records(
    frame, tmp_path
):
    archives_df = write_archives(
        frame(SCHEMA, (1, "u", "ab"), (2, "u", "ab")), str(tmp_path / "small"), DATE, 3
    )
    assert (
        collect_sorted_tuples(read_archives(archives_df), "record_type")
        == [("response",)] * 2
    )
    assert (
        collect_sorted_tuples(
            read_archives(write_archives(frame(SCHEMA), str(tmp_path / "none"), DATE))
        )
        == []
    )
    with pytest.raises(FileExistsError):
        write_archives(frame(SCHEMA), str(tmp_path / "small"), DATE)


@pytest.mark.parametrize(
    "old, new, message",
    [
        (b"hello", b"jello", "block does not match"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "payload does not match"),
        (
            b"response\r\nContent-Length: ",
            b"response\r\nContent-Length: 1",
            "does not end",
        ),
        (b"</p>\r\n\r\n", b"</p>more\r\n\r\n", "does not end"),
        (b"response\r\nContent-Length", b"response\r\nLength", "no Content-Length"),
        (b"WARC/1.1", b"WORK/1.1", "no WARC record"),
    ],
)
def test_reports_corrupt_record_and_reads_adjacent_records(old, new, message):
    corrupt_record = gzip.compress(gzip.decompress(record(2)).replace(old, new))
    first, second, third = read_records(
        io.BytesIO(record(1) + corrupt_record + record(3))
    )
    assert message in second["error"] and second["offset"] == len(record(1))
    assert (first["page_id"], third["page_id"]) == (1, 3)


def test_recovers_from_corrupt_gzip_member_and_detects_truncation():
    corrupt_record = record(2)[:40] + bytes(20) + record(2)[60:]
    actual = list(
        read_records(
            io.BytesIO(record(1) + corrupt_record + record(3) + record(4)[:-5])
        )
    )
    assert [row.get("page_id") for row in actual] == [1, None, 3, None]
    assert "ends within" in actual[-1]["error"]


def test_reads_records_from_third_party_writers():
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: SHA-256:{hashlib.sha256(b'abc').hexdigest()}"
    (actual,) = read_records(
        io.BytesIO(
            gzip.compress(f"{header}\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n".encode())
        )
    )
    assert (actual["record_type"], actual["payload"], actual["payload_digest"]) == (
        "resource",
        b"abc",
        sha1(b"abc"),
    )


def test_corrupt_archive_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(record(1) + record(2)[:-9])
    archives_df = list_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(
        read_archives(archives_df, strict=False), "page_id"
    ) == [(None,), (1,)]
    with pytest.raises(PythonException, match="ends within"):
        read_archives(archives_df).collect()


def test_reads_each_archive_in_separate_partition(spark, tmp_path):
    for page_id in range(12):
        (tmp_path / f"{page_id}.warc.gz").write_bytes(record(page_id))
    records_df = read_archives(list_archives(spark, str(tmp_path)))
    assert (
        len(set(collect_sorted_tuples(records_df.select(spark_partition_id())))) == 12
    )


def test_query_lists_every_page(spark, data_root):
    pages = pq.read_table(data_root / "sf0.001" / "pages.parquet").to_pylist()
    actual_df = queries.archived_pages(spark, str(data_root / "sf0.001"))
    expected = sorted(
        (page["page_id"], len(data := page["html"].encode()), sha1(data))
        for page in pages
    )
    assert (
        collect_sorted_tuples(actual_df, "page_id", "payload_bytes", "payload_digest")
        == expected
    )
