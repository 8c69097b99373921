"""Convert legacy ARC crawls to WARC with payload deduplication, and read WARC files.

Each task streams one file at a time. Payloads are never shuffled: a first pass indexes their digests, Spark
selects one original per digest across all files, and a second pass writes the output.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candor.llm import files
from candor.llm.archive_records import (
    ArcRecord,
    digest,
    read_arc,
    read_warc,
    split_http,
    encode_warc_record,
)
from candor.llm.tables import MaterializedTable
from candor.storage import folders
from candor.storage.scratch import materialize, scratch_scope

# Break-even point: a revisit record takes about as much space as a payload of this size.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 4 << 20
_INDEX_SCHEMA = "file string, offset bigint, url string, date string, http_headers string, payload_digest string"
_MANIFEST_SCHEMA = "arc_file string, warc_file string, records bigint, revisits bigint, skipped_bytes bigint"
_RECORDS_SCHEMA = """file string, record_id string, record_type string, url string, date string, refers_to string,
    payload_digest string, http_headers string, payload binary"""


def convert_arc_files(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> DataFrame:
    """Write a ``.warc.gz`` file to ``target`` for each ``.arc`` or ``.arc.gz`` file under ``source``.

    A version block becomes a ``warcinfo`` record, an HTTP capture a ``response``, and anything else, such as
    a DNS lookup, a ``resource``. Each gets an ISO date, SHA-256 digests and an id derived from its file
    and offset, so task retries write identical bytes. Responses with the same payload of at least
    ``min_revisit_bytes`` are deduplicated: one is kept and the others become ``revisit`` records that refer to
    it. The one kept has the lowest ``precedence``, an expression over ``url``, ``date`` and ``http_headers``;
    by default it is the earliest. Ties are broken by file, then offset.

    Returns one row of counts per file, saved as ``manifest`` once all files are written. Fails if ``target``
    already has a manifest. Empty payloads never become revisits, and duplicate records are not dropped.
    Incomplete records are marked as truncated, and bytes outside any record are skipped and counted. The
    manifest is empty if there are no input files.
    """
    target = folders.qualify_path(spark, target)
    folders.require_paths_absent(spark, f"{target}/manifest")
    folders.create(spark, target)

    def index_payloads(file: str) -> Iterator[tuple]:
        for record in read_arc(file):
            headers, payload = split_http(record.block)
            if (
                record.warc_type == "response"
                and not record.is_truncated
                and len(payload) >= max(min_revisit_bytes, 1)
            ):
                yield file, record.offset, record.url, record.date, headers.decode(
                    "latin-1"
                ), digest(payload)

    def convert_file(file: str, revisits: list[dict] | None) -> Iterator[tuple]:
        originals_by_offset = {
            revisit["offset"]: revisit["original"] for revisit in revisits or []
        }
        stem = re.sub(r"\.arc(\.gz)?$", "", posixpath.basename(file))
        warc_path = (
            f"{target}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, file).hex[:16]}.warc.gz"
        )
        n_records = 0
        skipped_bytes = 0
        with files.create(warc_path) as stream:
            for record in read_arc(file):
                stream.write(
                    _to_warc_record(
                        file, record, originals_by_offset.get(record.offset)
                    )
                )
                n_records, skipped_bytes = n_records + 1, skipped_bytes + record.skipped
        yield file, warc_path, n_records, len(originals_by_offset), skipped_bytes

    with scratch_scope():
        arc_files = _list_files(spark, source, "*.{arc,arc.gz}")
        rank = (F.col("date") if precedence is None else precedence).alias("rank")
        captures = materialize(
            _flat_map_files(
                arc_files.rows, arc_files.count, index_payloads, _INDEX_SCHEMA
            ).select(
                "payload_digest",
                F.struct(rank, "file", "offset", "url", "date").alias("capture"),
            )
        )
        files_with_revisits = arc_files.rows.join(
            _revisits_by_file(captures), "file", "left"
        )
        manifest = _flat_map_files(
            files_with_revisits, arc_files.count, convert_file, _MANIFEST_SCHEMA
        )
        folders.write_atomically(spark, f"{target}/manifest", manifest.write.parquet)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{target}/manifest")


def read_warc_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``source`` as one row per record.

    HTTP headers and payload are separate columns. A revisit's ``payload`` is empty, and its ``refers_to`` is
    the ``record_id`` of the record that holds the payload.
    """

    def read_records(file: str) -> Iterator[tuple]:
        for fields, block in read_warc(file):
            headers, payload = split_http(block)
            field_names = (
                "record-id",
                "type",
                "target-uri",
                "date",
                "refers-to",
                "payload-digest",
            )
            yield file, *(
                fields.get(f"warc-{name}") for name in field_names
            ), headers.decode("latin-1"), payload

    warc_files = _list_files(spark, source, "*.{warc,warc.gz}")
    return _flat_map_files(
        warc_files.rows, warc_files.count, read_records, _RECORDS_SCHEMA
    )


def _list_files(spark: SparkSession, folder: str, pattern: str) -> MaterializedTable:
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return MaterializedTable(files_df.select(F.col("path").alias("file")))


def _flat_map_files(
    files_df: DataFrame, n_files: int, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over ``files_df`` with one task per ``file``, passing each row as keyword arguments."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in (
            row
            for batch in batches
            for kwargs in batch.to_pylist()
            for row in func(**kwargs)
        ):
            rows.append(row)
            batch_bytes += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files_df.repartitionByRange(max(n_files, 1), "file").mapInArrow(
        process_partition, schema
    )


def _revisits_by_file(captures: DataFrame) -> DataFrame:
    """Collect each revisit's ``offset`` and ``original`` per ``file``. The file's record count bounds the list size."""
    duplicate_digests = MaterializedTable(
        captures.groupBy("payload_digest")
        .agg(F.min("capture").alias("original"), F.count("*").alias("captures"))
        .where("captures > 1")
    )
    return (
        duplicate_digests.join_to(captures, ["payload_digest"], "inner")
        .where("capture != original")
        .groupBy("capture.file")
        .agg(F.collect_list(F.struct("capture.offset", "original")).alias("revisits"))
    )


def _record_id(file: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{offset}').urn}>"


def _escape_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url)


def _to_warc_record(file: str, record: ArcRecord, original: dict | None) -> bytes:
    record_id = _record_id(file, record.offset)
    fields = {
        "WARC-Type": record.warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": record.date,
    }
    if record.warc_type == "warcinfo":
        return encode_warc_record(
            {**fields, "Content-Type": "text/plain"}, record.block
        )
    headers, payload = split_http(record.block)
    fields |= {
        "WARC-Target-URI": _escape_uri(record.url),
        "WARC-IP-Address": None if record.ip in ("-", "0", "0.0.0.0") else record.ip,
        "WARC-Payload-Digest": digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            "application/http;msgtype=response" if headers else record.content_type
        ),
    }
    if original is None:
        return encode_warc_record(fields, record.block)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["file"], original["offset"]),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }
    return encode_warc_record(fields, headers)
