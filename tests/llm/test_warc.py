"""Tests for lossless WARC round trips and error reporting on corrupt archives."""

from __future__ import annotations

import io
import random
from hashlib import sha256

import pytest
import zstandard
from pyspark.errors import PythonException

from ridegap.llm import queries, sql, warc
from ridegap.llm.warc_format import build_dictionary_frame, format_record, read_records
from ridegap.session import overridden
from tests.builders import table, write_files
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import PAGES_SCHEMA, prose, with_conflicting_columns

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2025-01-02",
    "WARC-Target-URI": "a:b",
}
VALID_RECORD = format_record(FIELDS, b"hello")


def frame(record: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(record)


def read(archive: bytes) -> list:
    return [
        record.get("error") or record["payload"]
        for record in read_records(io.BytesIO(archive), 1 << 20)
    ]


@pytest.mark.parametrize("pack", [bytes, frame])
def test_reads_dictionary_from_leading_frame(pack):
    rng = random.Random(1)
    dictionary = zstandard.train_dictionary(
        2000, [format_record(FIELDS, prose(rng, 30).encode()) for _ in range(200)]
    )
    records = frame(VALID_RECORD, dict_data=dictionary) * 2
    assert (
        read(build_dictionary_frame(pack(dictionary.as_bytes())) + records)
        == [b"hello"] * 2
    )
    assert ["cannot be decoded" in error for error in read(records)] == [True, True]


def test_handles_skippable_frames_folded_headers_and_large_blocks():
    blocks = [b"", b"\r\n\r\n", bytes(300_000), random.Random(2).randbytes(300_000)]
    frames = [
        frame(format_record(FIELDS | {"Note": "one\r\n two"}, block))
        for block in blocks
    ]
    assert read(b"\x50\x2a\x4d\x18\x02\0\0\0hi".join(frames)) == blocks


# These records and frames are corrupted on purpose.
@pytest.mark.parametrize(
    ("broken", "complaint"),
    [
        (frame(VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1")), "version"),
        (
            frame(VALID_RECORD.replace(b"Length: 5", b"Length: 4")),
            "content-length is 4",
        ),
        (
            frame(VALID_RECORD.replace(b"Length: 5", b"Length: 9")),
            "content-length is 9",
        ),
        (
            frame(VALID_RECORD.replace(b"Length: 5", b"Length: -5")),
            "content-length is malformed",
        ),
        (frame(VALID_RECORD + VALID_RECORD), "content-length is 5"),
        (frame(VALID_RECORD.replace(b"WARC-Date:", b"WARC Date")), "header line"),
        (
            frame(VALID_RECORD.replace(b"2025-01-02", b"today")),
            "warc-date is malformed",
        ),
        (
            frame(format_record(FIELDS | {"WARC-Target-URI": None}, b"")),
            "lacks warc-target-uri",
        ),
        (
            frame(format_record(FIELDS | {"WARC-Payload-Digest": "sha1:AAAA"}, b"x")),
            "digest does not match",
        ),
        (frame(VALID_RECORD)[:-4] + bytes(4), "cannot be decoded"),
        (frame(format_record(FIELDS, bytes(2 << 20))), "larger than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_reads_adjacent_records(broken, complaint):
    before, error, after = read(frame(VALID_RECORD) + broken + frame(VALID_RECORD))
    assert before == after == b"hello" and complaint in error


def test_truncated_archive_yields_complete_records():
    for length in range(1, len(frame(VALID_RECORD))):
        payload, error = read(frame(VALID_RECORD) + frame(VALID_RECORD)[:length])
        assert payload == b"hello" and "ends inside a frame" in error


def test_strict_read_fails_on_corrupt_record(spark, tmp_path):
    archive_dir = write_files(
        tmp_path,
        {
            "a.warc.zst": frame(VALID_RECORD) + b"not a frame",
            "empty.warc.zst": b"",
            "other": b"x",
        },
    )
    records_df = warc.read_archives(spark, archive_dir).select("offset", "payload")
    assert_rows(records_df, [(0, b"hello"), (len(frame(VALID_RECORD)), None)])
    with pytest.raises(PythonException, match="no Zstandard frame"):
        warc.read_archives(spark, archive_dir, strict=True).collect()


@pytest.mark.parametrize("stream_from", [0, 1 << 30])
def test_edge_case_pages_round_trip(spark, tmp_path, stream_from):
    duplicate_html = "é" * 50
    long_html = prose(random.Random(3), 200_000)
    responses = [
        (1, None, None),
        (2, "", ""),
        (3, "a\r\nb: c", duplicate_html),
        (3, "x", duplicate_html),
        (4, "x", long_html),
    ]
    responses += [
        (5, "x", "s" * 99),
        (6, "x", "s" * 99),
        (7, "x", "\r\n\r\nWARC/1.1\r\n"),
        (None, "x", "n" * 200),
    ]
    revisits = [(9, "x", duplicate_html), (None, "x", duplicate_html)]
    archive_dir = str(tmp_path / "with space")
    warc.write_archives(
        with_conflicting_columns(
            table(spark, PAGES_SCHEMA, responses + revisits)
        ).repartition(3),
        archive_dir,
    )

    records_df = warc.read_archives(
        spark, archive_dir, strict=True, stream_from=stream_from
    )
    expected = [
        (page_id, "response", (html or "").encode(), None)
        for page_id, _, html in responses
    ]
    expected += [(page_id, "revisit", b"", "3") for page_id, _, _ in revisits]
    columns = [
        "bigint(headers['page-id'])",
        "record_type",
        "payload",
        "headers['refers-to-page-id']",
    ]
    assert_rows(records_df.selectExpr(*columns), expected)
    headers_by_page = {
        row.headers.get("page-id"): row.headers
        for row in records_df.select("headers").collect()
    }
    assert (
        headers_by_page["9"]["warc-refers-to"] == headers_by_page["3"]["warc-record-id"]
    )
    assert (
        headers_by_page["9"]["warc-payload-digest"]
        == f"sha256:{sha256(duplicate_html.encode()).hexdigest()}"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, PAGES_SCHEMA, responses), archive_dir)


def test_writes_dictionary_for_large_input_and_no_files_for_empty_input(
    spark, village_dir, tmp_path
):
    pages_df = queries.read_table(spark, village_dir, "pages")
    assert (
        sum(
            row.records
            for row in warc.write_archives(pages_df, str(tmp_path / "all")).collect()
        )
        == pages_df.count()
    )
    assert {file.read_bytes()[:4] for file in (tmp_path / "all").iterdir()} == {
        build_dictionary_frame(b"")[:4]
    }
    assert (
        warc.write_archives(pages_df.limit(0), str(tmp_path / "none")).collect() == []
    )
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def test_round_trip_report_matches_reference_sql(spark, village_dir, tmp_path):
    pages_df = queries.read_table(spark, village_dir, "pages")
    duplicates_df = pages_df.selectExpr("page_id * 7 + 1000", "url", "html").limit(9)
    pages_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        queries.warc_round_trip(spark, str(tmp_path)), str(tmp_path), sql.ARCHIVED_PAGES
    )


def test_deduplicates_skewed_payload_without_shuffling_unique_pages(spark, tmp_path):
    pages_df = spark.range(3000, numPartitions=4).selectExpr(
        "id AS page_id",
        "concat('a:', id) AS url",
        "repeat(md5(string(if(id % 3 = 1, 1, id))), 4) AS html",
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warc.write_archives(pages_df, str(tmp_path))
    records = warc.read_archives(spark, str(tmp_path), strict=True).collect()
    assert sorted(int(record.headers["page-id"]) for record in records) == list(
        range(3000)
    )
    revisits = [record for record in records if record.record_type == "revisit"]
    assert len(revisits) == 999
    revisit_headers = {
        (record.headers["refers-to-page-id"], record.http_headers["content-length"])
        for record in revisits
    }
    assert revisit_headers == {("1", "128")}
    responses = [record for record in records if record.record_type == "response"]
    archive_partitions = {
        (record.archive, int(record.headers["page-id"]) // 750) for record in responses
    }
    assert (
        len(archive_partitions)
        == len({archive for archive, _ in archive_partitions})
        == 4
    )
