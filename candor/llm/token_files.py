"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

The corpus is a folder of shards, each made up of three headerless files of little-endian integers:

- ``<name>.tokens``: the documents' concatenated token ids; unsigned, 16 bits if all ids fit, else 32;
- ``<name>.offsets``: unsigned 64-bit, the start offset of each document in the shard, then the end offset of the last;
- ``<name>.docs``: signed 64-bit, the ``doc_id`` of each document.

The Parquet table ``manifest`` lists the shards in order. Its ``base`` column, a prefix sum of the shard sizes,
converts shard offsets to global corpus offsets. The manifest is written last, and any files it does
not list are orphans from failed tasks.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candor.llm import files
from candor.llm.batches import split_batches, prefer_small_batches
from candor.llm.encoding import Encoder
from candor.llm.tables import select_texts
from candor.storage import folders

# Sentinel for a null doc_id in the binary files.
NO_ID = -(1 << 63)

_TEXT_BYTES = 2 << 20
_READ_TOKENS = 1 << 20
_SHARD_SCHEMA = (
    "name string, first_doc_id bigint, documents bigint, tokens bigint, id_bytes int"
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, write the corpus in ascending ``doc_id`` order and return the manifest.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` library's format; only the driver needs it.
    The texts are range-partitioned once, and each task streams its partition into one shard.

    A null or empty text is encoded as just ``eos_id``, and no text is truncated. Every row is written, including
    duplicates. Rows with the same id are ordered by text hash, and null ids sort first. Empty input produces an
    empty manifest. Other columns are ignored. Fails if ``folder`` already contains a completed corpus.
    """
    spark = docs.sparkSession
    folder = folders.qualify_path(spark, folder)
    folders.require_paths_absent(spark, f"{folder}/manifest")
    folders.create(spark, folder)
    prefer_small_batches(spark)

    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    id_bytes = (
        2
        if max(eos_id, *Encoder(tokenizer_json).tokenizer.get_vocab().values())
        < 1 << 16
        else 4
    )
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def get_worker_encoder() -> Encoder:
        """Return the worker's encoder. Broadcasts are deserialized once per worker, so its cache spans tasks."""
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        return tokenizer_broadcast.value["encoder"]

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, _TEXT_BYTES)
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        shard_name = f"shard-{uuid.uuid4().hex}"
        n_docs = 0
        n_tokens = 0
        with (
            files.create(f"{folder}/{shard_name}.tokens") as token_file,
            files.create(f"{folder}/{shard_name}.offsets") as offset_file,
            files.create(f"{folder}/{shard_name}.docs") as doc_file,
        ):
            offset_file.write(bytes(8))
            for chunk in itertools.chain([first_chunk], chunks):
                ids, offsets = get_worker_encoder().encode(chunk["text"])
                end_offsets = n_tokens + offsets[1:] + np.arange(1, len(offsets))
                token_file.write(
                    np.insert(ids, offsets[1:], eos_id)
                    .astype(f"<u{id_bytes}")
                    .tobytes()
                )
                offset_file.write(end_offsets.astype("<u8").tobytes())
                doc_file.write(chunk["doc_id"].to_numpy().astype("<i8").tobytes())
                n_docs, n_tokens = n_docs + chunk.num_rows, int(end_offsets[-1])
        yield pa.record_batch(
            [
                [shard_name],
                first_chunk["doc_id"][:1],
                [n_docs],
                [n_tokens],
                pa.array([id_bytes], pa.int32()),
            ],
            ["name", "first_doc_id", "documents", "tokens", "id_bytes"],
        )

    # Including the text hash allows rows with the same id to be split across partitions.
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    shards = (
        select_texts(docs)
        .withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, _SHARD_SCHEMA)
        .withColumn("shard", F.spark_partition_id())
    )
    base_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    folders.write_atomically(
        spark,
        f"{folder}/manifest",
        shards.withColumn("base", base_offset).write.parquet,
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, shard int, base bigint").parquet(
        f"{folder}/manifest"
    )


class Shard:
    """Shard reader for training loops: ``shard.tokens(i, i + 1)`` returns the token ids of ``shard.doc_ids[i]``."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        self._path = f"{folder}/{name}"
        self._id_bytes = id_bytes
        self._token_file = files.open_file(f"{self._path}.tokens")
        self.doc_ids = self._array("docs")
        self.offsets = self._array("offsets")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of documents ``[start, stop)``, as a zero-copy view if the file is memory-mapped."""
        self._token_file.seek(int(self.offsets[start]) * self._id_bytes)
        n_bytes = int(self.offsets[stop] - self.offsets[start]) * self._id_bytes
        return np.frombuffer(
            self._token_file.read_buffer(n_bytes), f"<u{self._id_bytes}"
        )

    def _array(self, suffix: str) -> np.ndarray:
        with files.open_file(f"{self._path}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), "<i8")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the document's token ids, including the EOS id, as little-endian unsigned 32-bit integers.
    """
    folder = folders.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            shard = Shard(folder, entry["name"], entry["id_bytes"])
            batch_bounds = np.searchsorted(
                shard.offsets,
                [*range(0, entry["tokens"], _READ_TOKENS), entry["tokens"]],
            )
            for start, stop in itertools.pairwise(np.unique(batch_bounds)):
                doc_ids = shard.doc_ids[start:stop]
                offsets = shard.offsets[start : stop + 1]
                buffers = [
                    (4 * (offsets - offsets[0])).astype(np.int32),
                    shard.tokens(start, stop).astype("<u4"),
                ]
                ids = pa.Array.from_buffers(
                    pa.binary(), len(doc_ids), [None, *map(pa.py_buffer, buffers)]
                )
                yield pa.record_batch(
                    [
                        pa.array(doc_ids, mask=doc_ids == NO_ID),
                        entry["base"] + offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    manifest = read_manifest(spark, folder)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
