"""Group near-duplicate documents using MinHash LSH, verifying candidates against their full shingle sets.

1. Sketch every text in one pass. Documents with identical sets become one node, identified by their minimum id.
2. Bucket nodes by signature band. Each node gets one candidate edge to the bucket's minimum node, its centre.
   This forms star graphs and bounds the edge count by nodes times bands.
3. Verify each star's edges in one task using the full sets. Two leaves can be similar to each other but not to
   the centre, so leaves that are still in different components are also compared with each other.
4. Split stars that are too large for one task into blocks. An exact second pass finds links across blocks.
5. Compute connected components from the verified links. Each task emits fewer links than it has nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.llm.batches import (
    split_batches,
    list_array,
    lengths_to_offsets,
    prefer_small_batches,
    concat_ranges,
)
from candor.llm.components import connected_components
from candor.llm.minhash import Banding, ShingleSets
from candor.llm.tables import MaterializedTable, pack_rows, select_texts
from candor.operators.ordering import top_k
from candor.storage.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    write_table,
)

_TEXT_BYTES = 2 << 20
# A node's weight is its shingle count plus 1/_BLOCK_NODES of a block, which also bounds the nodes per block.
_BLOCK_NODES = 256
_LINKS = pa.schema({"high": pa.int64(), "low": pa.int64()})


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased, split on ASCII whitespace and compared in full. A text with fewer than
    ``shingle_words`` words is a single shingle. There are no false positives, and the false negative rate is
    below ``minhash.MISS_RATE``. A task compares about ``block_shingles`` shingles at a time, which bounds its
    memory use without affecting the result.

    A null or blank text has an empty set and is never linked, nor is a row with a null id. Rows with the same
    id are treated as one document, which can be linked through any of its texts. Empty input returns no rows.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` for each row.

        ``kept`` is true if the row's id is that minimum or is null. Other columns are ignored.
        """
        prefer_small_batches(docs.sparkSession)
        output_path = f"{scratch_folder(docs.sparkSession)}/groups"
        texts = select_texts(docs)
        with scratch_scope():
            sketches = materialize(self._sketches(texts))
            valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            identical_sets = MaterializedTable(_find_identical_sets(valid_sketches))
            doc_nodes = identical_sets.join_to(valid_sketches, ["digest"]).withColumn(
                "node", F.coalesce("node", "doc_id")
            )
            exact_match_links = doc_nodes.select(
                F.col("doc_id").alias("high"), F.col("node").alias("low")
            )
            components = self._components(
                texts, doc_nodes.filter("node = doc_id"), exact_match_links
            )
            component = F.coalesce("component", "node")
            grouped = components.join_to(
                sketches.withColumnRenamed("doc_id", "node"), ["node"]
            ).select(
                F.col("node").alias("doc_id"),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("node")).alias("kept"),
            )
            return write_table(grouped, output_path)

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per group, with all columns. If rows share the kept id, the minimum text wins."""
        id_stats = (
            self.groups(docs)
            .groupBy("doc_id")
            .agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
        )
        duplicate_ids = MaterializedTable(
            id_stats.filter("rows > 1 OR NOT kept").drop("rows"),
            repeated=F.count_if("kept"),
        )
        rows = pack_rows(docs, doc_id=F.col("doc_id").cast("bigint"))
        deduplicated = duplicate_ids.join_to(rows, ["doc_id"], "left_anti").select(
            "row"
        )
        if duplicate_ids.measures["repeated"]:
            tied_rows = duplicate_ids.join_to(rows, ["doc_id"], "inner").filter("kept")
            sort_keys = [F.col("row.text"), F.col("row").cast("string")]
            deduplicated = deduplicated.union(
                top_k(tied_rows, ["doc_id"], sort_keys, 1).select("row")
            )
        return deduplicated.select("row.*")

    def _sketches(self, texts: DataFrame) -> DataFrame:
        banding = Banding.for_threshold(self.threshold)
        shingle_words = self.shingle_words

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _TEXT_BYTES):
                shingle_sets = ShingleSets.of(batch["text"], shingle_words)
                buckets = list_array(
                    shingle_sets.band_keys(banding).ravel(),
                    np.full(batch.num_rows, banding.bands),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": shingle_sets.sizes,
                        "digest": shingle_sets.digests(),
                        "buckets": buckets,
                    }
                )

        return texts.mapInArrow(
            compute_sketches,
            "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
        )

    def _components(
        self, texts: DataFrame, nodes: DataFrame, exact_match_links: DataFrame
    ) -> MaterializedTable:
        candidates = self._with_sets(
            texts, MaterializedTable(_assign_bucket_centres(nodes))
        )
        star_nodes = candidates.select(
            "node", "size", "shingles", F.explode("centres").alias("centre")
        )
        oversized_stars = MaterializedTable(
            star_nodes.groupBy("centre")
            .agg(self._blocks().alias("blocks"))
            .filter("blocks > 1")
        )

        num_blocks = F.coalesce("blocks", F.lit(1))
        block_ids = F.when(
            F.expr("node = centre"), _all_block_ids(num_blocks)
        ).otherwise(F.array(_hash_block_id(num_blocks)))
        tiled_nodes = oversized_stars.join_to(star_nodes, ["centre"]).withColumn(
            "tile", F.explode(block_ids)
        )
        links = self._confirmed(tiled_nodes.withColumn("component", F.col("node")))
        components = connected_components(links.unionByName(exact_match_links))
        if not oversized_stars.count:
            return components

        oversized_star_nodes = components.join_to(
            oversized_stars.join_to(star_nodes, ["centre"], "left_semi"), ["node"]
        )
        cross_block_links = MaterializedTable(
            self._links_across_blocks(
                oversized_star_nodes.withColumn(
                    "component", F.coalesce("component", "node")
                )
            )
        )
        return (
            connected_components(cross_block_links.rows.union(components.rows))
            if cross_block_links.count
            else components
        )

    def _with_sets(self, texts: DataFrame, stars: MaterializedTable) -> DataFrame:
        """Return the nodes that belong to a star, with their full ``shingles`` set and its ``size``."""
        shingle_words = self.shingle_words

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _TEXT_BYTES):
                hashes, sizes = ShingleSets.of(batch["text"], shingle_words)
                columns = [
                    batch["node"],
                    batch["centres"],
                    sizes,
                    list_array(hashes.view(np.int64), sizes),
                ]
                yield pa.record_batch(columns, ["node", "centres", "size", "shingles"])

        candidate_texts = stars.join_to(
            texts.withColumnRenamed("doc_id", "node"), ["node"], "inner"
        ).distinct()
        schema = (
            "node bigint, centres array<bigint>, size bigint, shingles array<bigint>"
        )
        return materialize(candidate_texts.mapInArrow(compute_shingles, schema))

    def _links_across_blocks(self, star_nodes: DataFrame) -> DataFrame:
        """Find links between different components of the stars that were split into blocks.

        Two exact filters prune most comparisons. First, a node with too many shingles unique to it cannot reach
        the threshold, which eliminates documents that only share boilerplate. Second, nodes in a star's largest
        component, such as a large group of duplicates, need not be compared with each other. Each block of the
        remaining nodes is paired with each block of the star in one tile.
        """
        singleton_counts = (
            star_nodes.select("node", "shingles")
            .distinct()
            .select(
                "node",
                F.hash("shingles").alias("version"),
                F.explode("shingles").alias("shingle"),
            )
            .groupBy("shingle")
            .agg(
                F.count("*").alias("holders"),
                F.min("node").alias("node"),
                F.min("version").alias("version"),
            )
            .filter("holders = 1")
            .groupBy("node", "version")
            .agg(F.count("*").alias("private"))
        )
        threshold = self._ratio()
        shared_count = F.col("size") - F.coalesce("private", F.lit(0))
        candidates = materialize(
            MaterializedTable(singleton_counts)
            .join_to(
                star_nodes.withColumn("version", F.hash("shingles")),
                ["node", "version"],
            )
            .filter(
                shared_count * threshold.denominator
                >= F.col("size") * threshold.numerator
            )
            .select("centre", "node", "component", "size", "shingles")
        )
        weight = F.col("weight")
        unresolved_stars = MaterializedTable(
            candidates.groupBy("centre", "component")
            .agg(self._weight().alias("weight"))
            .groupBy("centre")
            .agg(
                F.max(F.struct(weight, "component"))["component"].alias("largest"),
                self._blocks(F.sum(weight)).alias("blocks"),
                self._blocks(F.sum(weight) - F.max(weight)).alias("stray_blocks"),
            )
            .filter("stray_blocks > 0")
        )
        num_blocks = F.col("blocks")
        num_remaining_blocks = F.col("stray_blocks")
        star_side_tiles = F.transform(
            _all_block_ids(num_remaining_blocks),
            lambda remaining_block_id: remaining_block_id * num_blocks
            + _hash_block_id(num_blocks),
        )
        remaining_side_tiles = F.transform(
            _all_block_ids(num_blocks),
            lambda block_id: _hash_block_id(num_remaining_blocks) * num_blocks
            + block_id,
        )
        tile_ids = F.when(F.expr("component = largest"), star_side_tiles).otherwise(
            F.array_union(star_side_tiles, remaining_side_tiles)
        )
        return self._confirmed(
            unresolved_stars.join_to(candidates, ["centre"], "inner").withColumn(
                "tile", F.explode(tile_ids)
            )
        )

    def _confirmed(self, tiled_nodes: DataFrame) -> DataFrame:
        threshold = self._ratio()
        tiles = tiled_nodes.select("centre", "tile", "component", "shingles").groupBy(
            "centre", "tile"
        )
        return tiles.applyInArrow(
            lambda tile: _find_spanning_links(tile, threshold),
            "high bigint, low bigint",
        )

    def _weight(self) -> Column:
        return F.sum(F.col("size") + self.block_shingles // _BLOCK_NODES)

    def _blocks(self, weight: Column | None = None) -> Column:
        return F.ceil(
            (self._weight() if weight is None else weight) / self.block_shingles
        )

    def _ratio(self) -> Fraction:
        """Return the threshold as a fraction, so floating-point rounding cannot exclude pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return the minimum id as ``node`` for each ``digest`` shared by multiple documents."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.max("doc_id").alias("last")
    )
    return id_ranges.filter("node < last").drop("last")


def _assign_bucket_centres(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its buckets' distinct ``centres``. A centre lists itself."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    id_ranges = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.max("node").alias("last")
    )
    shared_buckets = MaterializedTable(id_ranges.filter("centre < last").drop("last"))
    centres = F.sort_array(F.collect_set("centre")).alias("centres")
    return (
        shared_buckets.join_to(node_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(centres)
    )


def _hash_block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("centre", "node"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), num_blocks - 1)


def _find_spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return enough links between a tile's components to connect all sets that meet the similarity threshold."""
    tile = tile.sort_by("component").combine_chunks()
    initial_labels = tile["component"].to_numpy()
    shingle_sets = tile["shingles"].chunk(0)
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)[:-1]
    shingle_ids = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    shingle_frequencies = np.bincount(shingle_ids)
    shared_counts = np.add.reduceat(shingle_frequencies[shingle_ids] > 1, offsets)

    def meets_threshold(
        overlaps: np.ndarray, centre: int, others: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * threshold.denominator
            >= (sizes[centre] + sizes[others] - overlaps) * threshold.numerator
        )

    labels = initial_labels.copy()
    for centre in range(len(sizes) - 1):
        candidates = centre + np.flatnonzero(labels[centre:] != labels[centre])
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_counts[centre], shared_counts[candidates]),
                centre,
                candidates,
            )
        ]
        if len(candidates):
            in_centre = np.zeros(len(shingle_frequencies), bool)
            in_centre[
                shingle_ids[offsets[centre] : offsets[centre] + sizes[centre]]
            ] = True
            in_intersection = in_centre[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            overlaps = np.add.reduceat(
                in_intersection, lengths_to_offsets(sizes[candidates])[:-1]
            )
            labels_to_merge = labels[
                np.append(
                    candidates[meets_threshold(overlaps, centre, candidates)], centre
                )
            ]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    needs_link = (labels != initial_labels) & (
        initial_labels != np.roll(initial_labels, 1)
    )
    return pa.table([initial_labels[needs_link], labels[needs_link]], _LINKS)
