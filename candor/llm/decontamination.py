"""Benchmark contamination detection using a prefix-filtered set join. Uses only built-in expressions.

Each window of a benchmark item is a set of short shingles. A document can contain the window only if
it contains every shingle, so the first shingle in any ordering can serve as a prefix filter. Shingles are
ordered by ascending corpus frequency, which keeps common phrases out of the join. Each prefix match gives
a candidate position, which is verified by comparing the words there with the window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.llm.expressions import ascii_lower
from candor.llm.tables import MaterializedTable, pack_rows, text_key, text_or_empty
from candor.storage.scratch import materialize

# Runs of ASCII letters, digits and non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find benchmark matches, returning ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for every row.

    ``benchmark_df`` has ``item_id`` and ``text``. Each item is split into sliding windows of ``window_words``
    words; a shorter item is a single window. Matching ignores ASCII punctuation and case.
    ``hit_words`` holds the zero-based positions of the document's words covered by a matching window,
    and ``item_ids`` holds the items those windows belong to. Both are deduplicated and sorted ascending.

    The full text is searched. Null or empty documents and items have no words and never match. Results
    depend only on the text, so duplicate rows and null ids are handled like any other row. An item with a
    null id contributes to ``hit_words`` but not ``item_ids``. An empty corpus returns no rows, and an empty
    benchmark produces no hits. Other columns are ignored.
    """
    spans = F.collect_set(F.struct("start", "length"))
    positions = F.transform(
        spans,
        lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    hits_df = (
        _find_window_matches(docs_df, benchmark_df, window_words)
        .groupBy("text_key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    word_counts_df = docs_df.select(
        "doc_id",
        text_key().alias("text_key"),
        F.regexp_count(text_or_empty(), F.lit(WORD)).alias("n_words"),
    )
    return (
        MaterializedTable(hits_df)
        .join_to(word_counts_df, ["text_key"])
        .select(
            "doc_id",
            "n_words",
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("hit_words", "item_ids")
            ),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving all columns. Null and empty texts are kept."""
    contaminated = MaterializedTable(
        _find_window_matches(docs_df, benchmark_df, window_words)
        .select("text_key")
        .distinct()
    )
    return contaminated.join_to(
        pack_rows(docs_df, text_key=text_key()), ["text_key"], "left_anti"
    ).select("row.*")


def _find_window_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int
) -> DataFrame:
    """Return ``text_key``, ``start``, ``length`` and ``item_id`` for every occurrence of a benchmark window."""
    windows = MaterializedTable(
        _build_benchmark_windows(benchmark_df, window_words),
        widths=F.collect_set("width"),
    )
    corpus_df = _corpus_shingles(
        docs_df, sorted(windows.measures["widths"]) or [SHINGLE_WORDS]
    )
    prefixes = MaterializedTable(_select_rarest_shingles(windows.rows, corpus_df))

    start = F.col("position") - F.col("offset")
    length = F.col("length")
    n_words = F.size("words")
    passage = F.concat_ws(" ", F.slice("words", start + 1, length))

    def find_verified_matches(block_df: DataFrame) -> DataFrame:
        candidates_df = (
            corpus_df.join(block_df, "shingle")
            .filter((length <= n_words) & start.between(0, n_words - length))
            .select(
                "text_key", start.alias("start"), "length", passage.alias("passage")
            )
        )
        return windows.join_to(candidates_df, ["passage"], "inner").select(
            "text_key", "start", "length", "item_id"
        )

    return _union_sequentially(
        [
            find_verified_matches(block_df)
            for block_df in prefixes.broadcast_blocks("shingle")
        ]
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD), 0)


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return each window of each item as a space-separated ``passage`` with its shingle ``width``."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.slice("words", F.col("start"), window_words)
    return (
        benchmark_df.select("item_id", _tokenize().alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id",
            F.concat_ws(" ", window).alias("passage"),
            F.least(F.size(window), F.lit(SHINGLE_WORDS)).alias("width"),
        )
        .distinct()
    )


def _corpus_shingles(docs_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return one shingle row per word and width. The rows exist only inside the broadcast join's codegen loop."""
    position = F.col("position")
    hashes = [
        F.xxhash64(*(F.get("words", position + offset) for offset in range(width)))
        for width in widths
    ]
    # A non-outer posexplode would make Spark add a filter that tokenizes every text a second time.
    exploded_words = F.posexplode_outer("words").alias("position", "word")
    return (
        docs_df.select(text_key().alias("text_key"), _tokenize().alias("words"))
        .select("text_key", "words", exploded_words)
        .withColumn(
            "shingle", F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
        )
    )


def _select_rarest_shingles(windows_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return each window's rarest ``shingle``, its ``offset`` in the window, and the window ``length``.

    Windows with a shingle absent from the corpus cannot match and are dropped. The result is deduplicated
    on these three columns, which bounds the join fan-out per document word.
    """
    shingles_df = (
        windows_df.select("passage", "width", F.split("passage", " ").alias("words"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
        )
        .select(
            "passage",
            F.xxhash64(F.slice("words", F.col("offset") + 1, F.col("width"))).alias(
                "shingle"
            ),
            "offset",
            F.size("words").alias("length"),
        )
    )
    blocks = MaterializedTable(
        shingles_df.select("shingle").distinct()
    ).broadcast_blocks("shingle")
    counts_df = _union_sequentially(
        [
            corpus_df.join(block_df, "shingle").groupBy("shingle").count()
            for block_df in blocks
        ]
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset", "length"
    )
    return (
        shingles_df.join(counts_df, "shingle", "left")
        .groupBy("passage")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.count > 0")
        .select("rarest.shingle", "rarest.offset", "rarest.length")
        .distinct()
    )


def _union_sequentially(dfs: list[DataFrame]) -> DataFrame:
    """Union the DataFrames, materializing all but the last so that only one broadcast is held at a time."""
    return reduce(DataFrame.unionByName, [*map(materialize, dfs[:-1]), dfs[-1]])
