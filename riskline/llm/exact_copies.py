"""Exact deduplication by merging runs of digests up a tree.

Each input partition turns its texts into a run of digests. In every round,
groups of ``fan_in`` neighbouring runs (log2(fan_in) binomial rounds at once)
exchange digests by value and merge them in sorted order. A merged run keeps
one entry for each text: its winning identifier and the number of its copies.
A text with millions of copies is thus at most ``fan_in`` entries in any
merge, and no task ever meets all copies of one text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.rows import keep_named, row_keys
from riskline.session import materialise, table_path


def merge_runs(digests: DataFrame, runs: int, fan_in: int = 16) -> DataFrame:
    """Merge runs (run, digest, n_bytes, best, copies) into one entry for each text.

    Two texts count as equal only if SHA-256 and length agree. ``best`` is a
    struct; the largest one wins.
    """
    width = 1
    while True:
        width *= fan_in
        digests = (
            digests.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest", "n_bytes")
            .agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))
        )
        if width >= runs:
            return digests.drop("run")


def exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Find documents with identical texts and choose the one that stays.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, keep_id (id of the row that stays), group_size, kept,
    text_sha256, key_a and key_b (the row's keys).

    A null text equals an empty one. Of equal texts the row with the largest
    id stays (``keep="smallest"``: the smallest); a null id stays only among
    nulls. Of rows that repeat id and text exactly one is kept. An empty table
    gives an empty result.
    """
    sign = {"largest": 1, "smallest": -1}[keep]
    text = F.coalesce("text", F.lit(""))
    digests = materialise(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).cast("long").alias("n_bytes"),
            F.monotonically_increasing_id().alias("row"),
            F.spark_partition_id().alias("run"),
            *row_keys(),
        ),
        "text-digests",
    )
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    best = F.struct((F.col("doc_id") * sign).alias("rank"), (-F.col("row")).alias("row"))
    merged = merge_runs(digests.select("run", "digest", "n_bytes", best.alias("best"), F.lit(1).alias("copies")), runs)
    return digests.join(merged, ["digest", "n_bytes"]).select(
        "doc_id",
        (F.col("best.rank") * sign).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == -F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "key_a",
        "key_b",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns kept."""
    return keep_named(docs, exact_copies(docs).filter("kept").select("key_a", "key_b"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored documents are copies of which, and which one of each group stays."""
    return exact_copies(spark.read.parquet(table_path(tables_dir, "documents"))).drop("key_a", "key_b")


DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
