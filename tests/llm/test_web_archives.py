"""Tests for ARC and WARC handling. All captures are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candor.llm.archive_records import read_arc, read_warc, encode_warc_record
from candor.llm.web_archives import convert_arc_files, read_warc_files

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Contains byte sequences that look like record boundaries in both ARC and WARC.
ADVERSARIAL_PAYLOAD = (
    b"\x00\xff\r\n\r\nWARC/1.1\r\n\nhttp://fake.example/ 1.1.1.1 19990101000000 text/html 5\nhello\n"
    + b"x" * 100
)


def arc(version: int, *captures: tuple[str, str, bytes]) -> list[bytes]:
    version_block = (
        "filedesc://test.arc",
        "19960923142103",
        b"%d 0 Test\nURL IP-address Archive-date\n" % version,
    )
    v2_fields = " 200 - - 0 test.arc" if version == 2 else ""
    return [
        f"{url} 192.0.2.1 {date} text/html; charset=x{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, block in [version_block, *captures]
    ]


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    folder = tmp_path_factory.mktemp("old crawl")
    v1_records = arc(
        1,
        ("http://a.example/late", "20010101000000", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        ("http://a.example/with space", "200102030405", HTTP_HEADER + b"short"),
        ("http://a.example/empty", "20010101000000", HTTP_HEADER),
        ("dns:a.example", "20010101000000", b"a.example. IN A 192.0.2.1"),
    )
    v2_records = arc(
        2,
        (
            "http://b.example/early",
            "19990101000000",
            b"HTTP/1.0 200 OK\n\n" + ADVERSARIAL_PAYLOAD,
        ),
        ("http://b.example/twice", "20020101000000", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        ("http://b.example/twice", "20020101000000", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        ("http://b.example/short", "20020101000000", HTTP_HEADER + b"short"),
        ("http://b.example/long", "20020101000000", HTTP_HEADER + bytes(20 << 20)),
    )
    (folder / "deeper").mkdir()
    (folder / "one.arc").write_bytes(b"".join(v1_records))
    (folder / "deeper" / "one.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (folder / "notes.txt").write_text("no archive")
    return str(folder)


def test_converts_both_arc_versions_and_deduplicates_payloads(spark, crawl, tmp_path):
    manifest = convert_arc_files(spark, crawl, str(tmp_path)).collect()
    assert sorted(
        (row.records, row.revisits, row.skipped_bytes) for row in manifest
    ) == [(5, 1, 0), (6, 2, 0)]
    records = read_warc_files(spark, str(tmp_path)).collect()
    assert Counter(row.record_type for row in records) == {
        "warcinfo": 2,
        "response": 5,
        "revisit": 3,
        "resource": 1,
    }
    assert len({row.record_id for row in records}) == len(records)

    by_url = {row.url: row for row in records}
    original = by_url["http://b.example/early"]
    assert (original.payload, original.payload_digest) == (
        ADVERSARIAL_PAYLOAD,
        f"sha256:{hashlib.sha256(ADVERSARIAL_PAYLOAD).hexdigest()}",
    )
    revisits = [row for row in records if row.record_type == "revisit"]
    assert {
        (row.refers_to, row.payload_digest, row.http_headers, len(row.payload))
        for row in revisits
    } == {(original.record_id, original.payload_digest, HTTP_HEADER.decode(), 0)}
    assert by_url["http://a.example/with%20space"].date == "2001-02-03T04:05:00Z"
    assert by_url["http://b.example/long"].payload == bytes(20 << 20)
    assert by_url["http://a.example/empty"].payload == b""
    with pytest.raises(FileExistsError):
        convert_arc_files(spark, crawl, str(tmp_path))


def test_conversion_is_deterministic_and_selects_original_by_precedence(
    spark, crawl, tmp_path
):
    for run in ("first", "second"):
        convert_arc_files(spark, crawl, str(tmp_path / run), precedence=F.col("url"))
    first, second = (
        {f.name: f.read_bytes() for f in (tmp_path / run).glob("*.gz")}
        for run in ("first", "second")
    )
    assert first == second and all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in first.values()
    )
    originals_df = read_warc_files(spark, str(tmp_path / "first")).filter(
        F.col("payload") == F.lit(ADVERSARIAL_PAYLOAD)
    )
    assert [row.url for row in originals_df.collect()] == ["http://a.example/late"]


def test_read_arc_skips_malformed_lines_and_flags_truncated_records(tmp_path):
    version_block, valid_record, last_record = arc(
        1,
        *(
            (
                f"http://a.example/{n}",
                "20010101000000",
                HTTP_HEADER + ADVERSARIAL_PAYLOAD,
            )
            for n in range(2)
        ),
    )
    (tmp_path / "torn.arc").write_bytes(
        version_block + b"garbage line\n" + valid_record + last_record[:-30]
    )
    actual = [
        (record.skipped, record.is_truncated)
        for record in read_arc(str(tmp_path / "torn.arc"))
    ]
    assert actual == [(0, False), (13, False), (0, True)]
    (tmp_path / "other.arc").write_bytes(valid_record)
    with pytest.raises(ValueError, match="version block"):
        list(read_arc(str(tmp_path / "other.arc")))


@pytest.mark.parametrize("member_per_record", [True, False])
def test_read_arc_recovers_partial_data_from_truncated_gzip(
    tmp_path, member_per_record
):
    blocks = [
        HTTP_HEADER + random.Random(size).randbytes(size) + bytes(size)
        for size in (0, 300, 100_000, 50)
    ]
    records = arc(
        2, *(("http://a.example/", "20010101000000", block) for block in blocks)
    )
    compressed = (
        b"".join(map(gzip.compress, records))
        if member_per_record
        else gzip.compress(b"".join(records))
    )
    for end in [*range(0, len(compressed), 997), len(compressed) - 3, len(compressed)]:
        (tmp_path / "torn.arc.gz").write_bytes(compressed[:end])
        recovered = list(read_arc(str(tmp_path / "torn.arc.gz")))[1:]
        assert all(
            block.startswith(record.block) for record, block in zip(recovered, blocks)
        )
        assert all(
            record.is_truncated == (record.block != block)
            for record, block in zip(recovered, blocks)
        )
        assert sum(len(record.block) for record in recovered) >= end - 2_000
    assert [record.block for record in recovered] == blocks

    (tmp_path / "altered.arc.gz").write_bytes(
        compressed[:50_000] + bytes([compressed[50_000] ^ 1]) + compressed[50_001:]
    )
    with pytest.raises(zlib.error):
        list(read_arc(str(tmp_path / "altered.arc.gz")))


def test_converts_partial_download_and_flags_truncated_record(spark, tmp_path):
    block = HTTP_HEADER + random.Random(0).randbytes(5_000)
    records = arc(
        1, *((f"http://a.example/{n}", "20010101000000", block) for n in range(2))
    )
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "torn.arc.gz").write_bytes(
        b"".join(map(gzip.compress, records))[:-1_000]
    )
    (manifest_row,) = convert_arc_files(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    ).collect()
    actual = [
        (fields["warc-type"], "warc-truncated" in fields)
        for fields, _ in read_warc(manifest_row.warc_file)
    ]
    assert actual == [("warcinfo", False), ("response", False), ("response", True)]


def test_read_warc_rejects_corrupted_record(tmp_path):
    record = gzip.decompress(encode_warc_record({"WARC-Type": "resource"}, b"payload"))
    (tmp_path / "altered.warc").write_bytes(record.replace(b"payload", b"PAYLOAD"))
    with pytest.raises(ValueError, match="damaged"):
        list(read_warc(str(tmp_path / "altered.warc")))


def test_empty_input_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc_files(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).count()
        == 0
    )
    assert read_warc_files(spark, str(tmp_path / "warc")).count() == 0
