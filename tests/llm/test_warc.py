"""Tests for lossless WARC round trips and the reader's handling of corrupt records."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text, read_sample_rows
from wardhouse.llm import queries
from wardhouse.llm.warc import describe_captures, read_warc, restore_pages, write_warc
from wardhouse.llm.warc_format import encode_record, labelled_digest, read_records
from wardhouse.operators.frames import create_local_df

PAGE_COLUMNS = "page_id long, url string, html string, key string, payload string"
NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


def compute_payload_digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_resource_record(block: bytes, payload_digest: str | None = None) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": payload_digest}, block
    )


def read_record_errors(
    archive: bytes, max_record_bytes: int = 10**6
) -> list[str | None]:
    return [
        record.problem for record in read_records(io.BytesIO(archive), max_record_bytes)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic inputs: a payload that looks like a WARC record, and a URL that attempts header injection.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    long_html = generate_text(1, 100_000)
    pages = [
        (5, "u5", warc_like_html),
        (-3, "u3", warc_like_html),
        (7, None, None),
        (8, "u8", ""),
        (9, "u9", long_html),
    ]
    pages += [
        (5, "u5", warc_like_html),
        (None, "u", warc_like_html),
        (10, "u\r\nWARC-Type: revisit", "x"),
    ]
    output_dir = tmp_path / "a b+c é"
    pages_df = create_local_df(
        spark, [(*page, "key", "payload") for page in pages], PAGE_COLUMNS
    )
    assert sum(
        row.records for row in write_warc(pages_df, str(output_dir), NOON).collect()
    ) == len(pages)

    refers_to = {5: -3, 8: 7}
    expected = [
        (
            page_id,
            len((html or "").encode()),
            compute_payload_digest(html),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, _, html in pages
    ]
    records_df = read_warc(spark, str(output_dir))
    assert_rows_equal(describe_captures(records_df).drop("url", "payload"), expected)
    assert_rows_equal(
        restore_pages(records_df).drop("url"),
        [(page_id, html or "") for page_id, _, html in pages],
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(warc_like_html.encode()) == 2
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir), NOON)


def test_small_payloads_are_not_deduplicated_and_empty_input_writes_no_records(
    spark, tmp_path
):
    pages_df = create_local_df(
        spark, [(n, "u", "x" * (n // 2 + 1), "", "") for n in range(4)], PAGE_COLUMNS
    )
    write_warc(pages_df.limit(0), str(tmp_path), NOON)
    assert read_warc(spark, str(tmp_path)).isEmpty()
    write_warc(pages_df, str(tmp_path), NOON, min_revisit_bytes=2)
    captures_df = describe_captures(read_warc(spark, str(tmp_path)))
    assert_rows_equal(
        captures_df.select("page_id", "refers_to"),
        [(0, None), (1, None), (2, None), (3, 2)],
    )


def test_reads_archives_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(
        make_resource_record(b"a") + make_resource_record(b"b")
    )
    spark.conf.set("fs.viewfs.mounttable.archives.link./crawl", tmp_path.as_uri())
    assert_rows_equal(
        read_warc(spark, "viewfs://archives/crawl").select("payload"),
        [(b"a",), (b"b",)],
    )


def test_archived_pages_on_sample_corpus(spark, sample_data):
    pages = read_sample_rows(sample_data / "sf0.01", "pages", "page_id", "url", "html")
    expected = [
        (
            page_id,
            len(html.encode()),
            compute_payload_digest(html),
            "response",
            None,
            url,
        )
        for page_id, url, html in pages
    ]
    assert_rows_equal(
        queries.archived_pages(spark, str(sample_data / "sf0.01")), expected
    )


def test_record_offsets_are_correct_across_buffer_boundaries():
    blocks = [
        random.Random(size).randbytes(size) for size in (0, 10, 200_000, 65_400, 3)
    ]
    members = [
        make_resource_record(block, "sha256:" + hashlib.sha256(block).hexdigest())
        for block in blocks
    ]
    records = list(read_records(io.BytesIO(b"".join(members)), 10**6))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(len(members))
    ]


def test_reader_reports_corruption_and_continues_when_recoverable(spark, tmp_path):
    # Synthetic records, deliberately corrupted.
    valid = make_resource_record(b"hello")
    bad_digest = gzip.compress(gzip.decompress(valid).replace(b"hello", b"jello"))
    bad_length = gzip.compress(gzip.decompress(valid).replace(b"hello", b"hello!"))
    assert read_record_errors(
        bad_digest
        + bad_length
        + make_resource_record(b"a", labelled_digest(b"b"))
        + gzip.compress(b"hi")
        + valid
    ) == [
        "warc-block-digest does not match",
        "content-length does not match",
        "warc-payload-digest does not match",
        "not a WARC record",
        None,
    ]
    assert "ends inside" in read_record_errors(valid + valid[:-3])[1]
    assert "unreadable" in read_record_errors(valid + b"garbage" + valid)[1]
    assert (
        "larger than"
        in read_record_errors(make_resource_record(bytes(5000)), max_record_bytes=1000)[
            0
        ]
    )
    (tmp_path / "damaged.warc.gz").write_bytes(bad_digest)
    with pytest.raises(Exception, match="damaged.warc.gz, byte 0"):
        describe_captures(read_warc(spark, str(tmp_path))).count()
