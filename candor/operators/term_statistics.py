"""Update corpus term counts incrementally with each archive load, avoiding a full recount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.operators import terms
from candor.operators.corpus import LOAD_ORDER, get_latest_reviews
from candor.session import run_concurrently
from candor.storage import folders
from candor.storage.scratch import spread_across_cores, write_table

SCHEMAS = {
    "terms": "term string, total_count bigint, doc_count bigint",
    "documents": "id bigint, loaded_at timestamp, row_id bigint, review string",
    "load": "load_name string, added bigint, replaced bigint",
}


class TermStatistics:
    """Persisted term counts for a corpus with one document per review ID.

    Each load is written to a ``<number>-<name>`` folder containing the updated counts, the changed
    documents and load metadata. The folder is committed atomically, so a load is never partially applied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def applied_loads(self) -> list[str]:
        return [
            name.split("-", 1)[1]
            for name in folders.list_children(self.spark, self.folder)
        ]

    def apply(
        self, load_name: str, archive_rows: DataFrame, stop_words: DataFrame
    ) -> bool:
        """Merge a load, idempotently by name, and return whether it was new. Loads may arrive out of order."""
        applied_loads = self.applied_loads()
        if load_name in applied_loads:
            return False

        def write_load(path: str) -> None:
            changes = write_table(self._changes(archive_rows), f"{path}/documents")
            term_counts = self._counts_after(
                spread_across_cores(changes, f"{path}/documents"), stop_words
            )
            change_counts = [
                F.count_if("is_added").alias("added"),
                F.count_if(~F.col("is_added")).alias("replaced"),
            ]
            load_metadata = changes.agg(
                F.lit(load_name).alias("load_name"), *change_counts
            )
            run_concurrently(
                self.spark,
                lambda: term_counts.write.parquet(f"{path}/terms"),
                lambda: load_metadata.write.parquet(f"{path}/load"),
            )

        return folders.write_atomically(
            self.spark,
            f"{self.folder}/{len(applied_loads):06d}-{load_name}",
            write_load,
        )

    def current(self) -> DataFrame:
        """Return ``(term, total_count, doc_count, idf)`` as of the last applied load."""
        num_documents = self._read("load").agg(F.sum("added")).first()[0]
        return terms.with_idf(self._read("terms", last_only=True), num_documents or 0)

    def _read(self, table_name: str, last_only: bool = False) -> DataFrame:
        loads = folders.list_children(self.spark, self.folder)
        paths = [
            f"{self.folder}/{load}/{table_name}"
            for load in (loads[-1:] if last_only else loads)
        ]
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(*paths)

    def _changes(self, archive_rows: DataFrame) -> DataFrame:
        """Return the load's new reviews and newer versions of stored ones, with any old text as ``replaced_review``."""
        incoming_df = get_latest_reviews(
            archive_rows.select("id", *LOAD_ORDER, "review")
        )
        stored_df = get_latest_reviews(
            self._read("documents").join(incoming_df, "id", "left_semi")
        ).select(
            "id",
            F.struct(*LOAD_ORDER).alias("stored_at"),
            F.col("review").alias("replaced_review"),
        )
        joined_df = incoming_df.join(stored_df, "id", "left").withColumn(
            "is_added", F.isnull("stored_at")
        )
        return joined_df.filter(
            F.col("is_added") | (F.struct(*LOAD_ORDER) > F.col("stored_at"))
        ).drop("stored_at")

    def _counts_after(self, changes: DataFrame, stop_words: DataFrame) -> DataFrame:
        signed_reviews = changes.select(
            F.stack(F.lit(2), F.lit(1), "review", F.lit(-1), "replaced_review").alias(
                "sign", "review"
            )
        )
        count_deltas = terms.count_terms_per_document(
            terms.with_tokens(signed_reviews, stop_words), "sign"
        ).select(
            "term",
            (F.col("sign") * F.col("term_count")).alias("total_count"),
            F.col("sign").alias("doc_count"),
        )
        return (
            self._read("terms", last_only=True)
            .unionByName(count_deltas)
            .groupBy("term")
            .agg(
                F.sum("total_count").alias("total_count"),
                F.sum("doc_count").alias("doc_count"),
            )
            .filter(F.col("doc_count") > 0)
        )
