"""WARC reader and writer tests. All pages and corrupt archives are synthetic."""

import gzip
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from footfall.llm.warc.archive import read_pages, read_warc, register_warc, write_pages
from footfall.llm.warc.records import encode_record, encode_gzip_member, scan_records
from tests.llm.corpus import sort_rows
from tests.support import get_executed_plan, create_df, collect_sorted_rows, settings

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING, digest STRING"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\nX-Note: two\r\n"
    b"\tlines\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Target-URI: ftp://b.example/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]
LAYOUTS = {
    "plain.warc": b"".join(THIRD_PARTY_RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
    "skippable.warc.gz": b"".join(
        encode_gzip_member(record, 6) for record in THIRD_PARTY_RECORDS
    ),
}


def scan(content, header_filter=lambda headers: True, with_blocks=True):
    return list(scan_records(io.BytesIO(content), header_filter, with_blocks))


@pytest.fixture(scope="module")
def foreign(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("foreign")
    for name, content in LAYOUTS.items():
        (archive_dir / name).write_bytes(content)
    return str(archive_dir)


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    nested_warc = "\r\n\r\n" + b"".join(THIRD_PARTY_RECORDS).decode() * 5000
    htmls = [
        (9, at_threshold),
        (3, at_threshold),
        (3, at_threshold),
        (None, at_threshold),
        (10, at_threshold),
    ]
    htmls += [
        (4, below_threshold),
        (5, below_threshold),
        (6, None),
        (7, ""),
        (-8, nested_warc),
    ]
    urls = [None, "http://a.example/\r\nWARC-Type: revisit"] * 5
    rows = [
        (page_id, url, html, "extra")
        for (page_id, html), url in zip(htmls, urls, strict=True)
    ]
    write_pages(create_df(spark, rows, PAGE_SCHEMA), str(tmp_path))
    (tmp_path / f"part-{'0' * 32}.warc.gz").write_bytes(b"left by a lost executor")

    pages_df = read_pages(spark, str(tmp_path)).drop("url")
    assert collect_sorted_rows(pages_df) == sort_rows(
        (
            page_id and str(page_id),
            *(("revisit", "3") if page_id in (9, 10) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, html in htmls
    )
    files = [path for path in tmp_path.glob("*.gz") if "0" * 32 not in path.name]
    archive_bytes = b"".join(gzip.decompress(path.read_bytes()) for path in files)
    assert archive_bytes.count(at_threshold.encode()) == 3


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_pages(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "new"))
    assert read_pages(spark, str(tmp_path / "new")).count() == 0


def test_reads_third_party_archives_with_one_partition_per_file(spark, foreign):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        records_df = read_warc(spark, foreign, ["record_type", "x_note", "payload"])
    expected = [("warcinfo", None, b"info"), ("response", "two lines", b"body")]
    expected.append(("metadata", None, b""))
    with_partition_df = records_df.withColumn("task", F.spark_partition_id())
    assert collect_sorted_rows(with_partition_df) == sort_rows(
        (*row, task) for row in expected for task in range(4)
    )


@pytest.mark.parametrize(
    "predicate, kinds",
    [
        (
            "record_type IN ('response', 'warcinfo') AND content_length > 4",
            {"response"},
        ),
        ("NOT (target_uri LIKE 'http:%')", {"metadata"}),
        ("target_uri IS NULL", {"warcinfo"}),
    ],
)
def test_header_predicates_are_pushed_down(spark, foreign, predicate, kinds):
    records_df = read_warc(spark, foreign, where=predicate)
    assert "Filter (" not in get_executed_plan(records_df)
    assert {row.record_type for row in records_df.collect()} == kinds


def test_filters_on_same_dataframe_are_independent(spark, foreign):
    records_df = read_warc(spark, foreign, ["record_type"])
    union_df = records_df.filter("record_type = 'response'").union(
        records_df.filter("record_type < 'n'")
    )
    assert collect_sorted_rows(union_df) == [("metadata",)] * 4 + [("response",)] * 4
    assert records_df.count() == 12


def test_writer_preserves_records_across_file_rollover(spark, foreign, tmp_path):
    register_warc(spark)
    writer = (
        read_warc(spark, foreign).write.format("warc").options(fileBytes=1, gzipLevel=0)
    )
    writer.mode("append").save(str(tmp_path))
    written_records = [
        record for path in tmp_path.glob("*.warc") for record in scan(path.read_bytes())
    ]
    assert len(list(tmp_path.glob("*.warc"))) == 12
    assert all(
        written_records.count(record) == 4 for record in scan(LAYOUTS["plain.warc"])
    )
    with pytest.raises(PySparkException, match="only ever added to"):
        writer.mode("overwrite").save(str(tmp_path))


def test_skipped_payload_is_not_decompressed():
    member = bytearray(
        encode_gzip_member(encode_record({"WARC-Type": "resource"}, bytes(99_999)), 0)
    )
    member[-50_000:] = b"\xff" * 50_000
    content = bytes(member) + LAYOUTS["skippable.warc.gz"]
    assert len(scan(content, lambda headers: headers["warc-type"] != "resource")) == 3
    assert len(scan(content, with_blocks=False)) == 4
    with pytest.raises(Exception, match="while decompressing"):
        scan(content)


@pytest.mark.parametrize("with_blocks", [True, False])
@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda record: encode_gzip_member(record, 6)]
)
def test_truncated_record_raises_eof_error(pack, with_blocks):
    with pytest.raises(EOFError):
        scan(pack(THIRD_PARTY_RECORDS[1])[:-12], with_blocks=with_blocks)
