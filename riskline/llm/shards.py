"""Assign documents to storage shards with a weighted hash tree.

The tree has three levels: regions, racks and shards. A document descends it
by one weighted draw at each level: every child gets the score
-ln(u) / weight, with u a hash of the document's id and the child's name in
(0, 1), and the lowest score wins. A child thus receives documents in
proportion to its weight, and a change of one weight moves documents only into
or out of the subtree whose weight changed: all other children keep their
scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.session import materialise, table_path

# (region, rack, shard, weight); shards are numbers, names are free text.
Topology = list[tuple[str, str, int, float]]

SLOT_ROWS = 20_000


def even_topology(shards: int, racks: int = 4, regions: int = 2) -> Topology:
    """Shards 0 to ``shards`` - 1 of weight 1 in equal racks and regions."""
    per_rack = -(-shards // (racks * regions))
    return [(f"region-{i // per_rack // racks}", f"rack-{i // per_rack}", i, 1.0) for i in range(shards)]


def _draw(key: Column, children: dict[str, float]) -> Column:
    """Name of the child that wins the weighted draw of a key."""
    scores = []
    for name, weight in children.items():
        drawn = F.shiftrightunsigned(F.xxhash64(key, key.isNull(), F.lit(name)), 11)  # 53 bits, exact as a double
        scores.append(F.struct((-F.log((drawn + 0.5) / 2.0**53) / weight).alias("score"), F.lit(name).alias("name")))
    return F.array_min(F.array(*scores))["name"]


def tree_shard(key: Column, topology: Topology) -> Column:
    """The shard that a key descends to. Shards without weight get nothing."""
    tree: dict[str, dict[str, dict[str, float]]] = {}
    for region, rack, shard, weight in topology:
        if weight > 0:
            tree.setdefault(region, {}).setdefault(rack, {})[str(shard)] = float(weight)
    weigh = lambda node: sum(map(weigh, node.values())) if isinstance(node, dict) else node

    def descend(node: dict, path: str) -> Column:
        if len(node) == 1:
            winner = None
        else:
            winner = _draw(key, {f"{path}/{name}": weigh(child) for name, child in node.items()})
        below = None
        for name, child in node.items():
            at = descend(child, f"{path}/{name}") if isinstance(child, dict) else F.lit(int(name))
            below = at if below is None else F.when(winner == f"{path}/{name}", at).otherwise(below)
        return below

    return descend(tree, "")


def assign_shards(docs: DataFrame, topology: Topology, grown: Topology | None = None) -> DataFrame:
    """Place every document in a shard of the topology.

    Reads ``doc_id`` and ``text``. Returns one row per input row: doc_id, size
    (UTF-8 bytes of the text, 0 if null), text_crc32, shard, slot (its place in
    the shard, from 0 without gaps) and, if a ``grown`` topology is given,
    grown_shard: where that one puts the document.

    The id alone decides the shard, so rows with one id, or with none, share
    it. Slots follow a hash of the row; they depend on the rows only.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        tree_shard(F.col("doc_id"), topology).alias("shard"),
        (tree_shard(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.xxhash64("doc_id", "text").alias("order"),
    )
    placed = materialise(placed, "sharded-documents")
    # A slot is the number of rows in earlier buckets of the shard plus the place in the row's own bucket.
    buckets = max(1, placed.count() // SLOT_ROWS)
    placed = placed.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "bucket").orderBy("order", "doc_id")
    return (
        placed.withColumn("inside", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("inside")).alias("slot"), "grown_shard")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents in 24 shards, and where they would be after one more shard opens in a region of its own."""
    topology = even_topology(24)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    placed = assign_shards(docs, topology, [*topology, ("new region", "new rack", 24, 1.0)])
    # Stored with each document: its length prefix of 8 bytes.
    return placed.select("doc_id", (F.col("size") + 8).alias("size"), "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
