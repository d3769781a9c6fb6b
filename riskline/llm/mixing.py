"""Mix the sources of a corpus to target weights.

Every source gets a target number of words. Its documents, in a hashed order,
form one long strip of words; the mix reads the strip from its start up to the
target, round again where the target exceeds the source. The part read is cut
into blocks of nearly equal size, the exact block quota of the source.

Blocks are then dealt to output shards down a binary tree. At each node the
blocks of all sources stand in a hashed random order and the first half goes
left, so the number of blocks that each source sends left is one draw of the
multivariate hypergeometric distribution: no quota is lost or rounded, and
every shard gets the mixture up to the noise of drawing without replacement.
Last, documents are shuffled inside their shard by a hash.

Everything is a DataFrame expression. No window ever holds a whole source:
positions in a strip are sums over hash buckets plus a sum within one bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.llm.rows import fresh_name, row_keys
from riskline.session import materialise, table_path

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 20_000


def _before(order: list, *group: str) -> Window:
    return Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float, least: float = 0.0) -> DataFrame:
    """Target words of each source (source, source_size) -> (+ target).

    ``share`` times all words are dealt by weight. Weights go to the sources in
    code-point order, null last, and repeat. A target stays between ``least``
    and ``most`` times its source's size; what a bound holds back or adds is
    reshared by weight among the rest. That fixed point is one common rate,
    target = rate * weight clipped to the bounds, found from sorted sums.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (rank % len(weights) + 1).cast("int"))
    sources = sizes.withColumn("weight", weight)
    # The total as a function of the rate is piecewise linear: a source starts to grow at one bend and stops at another.
    bends = F.array(
        F.struct((least * F.col("source_size") / F.col("weight")).alias("rate"), F.col("weight").alias("slope")),
        F.struct((most * F.col("source_size") / F.col("weight")).alias("rate"), (-F.col("weight")).alias("slope")),
    )
    pieces = sources.select(F.explode(bends).alias("bend")).select("bend.*").groupBy("rate").agg(F.sum("slope").alias("slope"))
    upto = Window.orderBy("rate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = pieces.withColumns({"slope": F.sum("slope").over(upto), "next": F.lead("rate").over(Window.orderBy("rate"))})
    gained = F.coalesce(F.sum(F.col("slope") * (F.col("next") - F.col("rate"))).over(_before(["rate"])), F.lit(0.0))
    words = sizes.agg(F.sum("source_size")).first()[0] or 0
    reach = F.lit(float(words * (share - least)))
    hit = pieces.withColumn("gained", gained).filter((F.col("gained") <= reach) & F.col("next").isNotNull())
    beyond = F.when(F.col("slope") > 1e-9, (reach - F.col("gained")) / F.col("slope")).otherwise(0)
    rate = hit.agg(F.max_by(F.col("rate") + beyond, "rate")).first()[0] or 0.0
    size = F.col("source_size").cast("double")
    target = F.greatest(size * least, F.least(size * most, F.col("weight") * rate))
    return sources.select("source", "source_size", target.alias("target"))


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's blocks (source_key, blocks) to shards: (source_key, block, shard).

    Shard sizes, in blocks, differ by one at most at each split of the tree.
    """
    blocks = quotas.select("source_key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    blocks = blocks.withColumns({"shard": F.lit(0), "width": F.lit(shards)})
    for level in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        drawn = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source_key", "block"), "source_key", "block")
        left = F.floor((F.col("width") + 1) / 2).cast("int")
        goes_left = F.row_number().over(drawn) * F.col("width") <= F.count(F.lit(1)).over(Window.partitionBy("shard")) * left
        blocks = blocks.select(
            "source_key",
            "block",
            F.when(goes_left, F.col("shard")).otherwise(F.col("shard") + left).alias("shard"),
            F.when(goes_left, left).otherwise(F.col("width") - left).alias("width"),
        )
    return blocks.drop("width")


def mix_sources(
    docs: DataFrame,
    weights: list[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    least: float = 0.0,
    shards: int = 64,
    blocks_per_shard: int = 64,
    whole: bool = False,
    seed: int = 1,
) -> DataFrame:
    """Plan a mixture of the documents' sources.

    Reads ``doc_id``, ``text`` and ``source``. Returns a row for each reading of
    a document, and one row with ``words`` = 0 for a document that the mix
    leaves out: doc_id, size (its words), source, source_size, target,
    turn (0 for the first reading), words (how many of its words are read),
    shard and slot (its place in the shuffled shard), row, key_a and key_b.

    A source's words add up to its target, rounded: the document at the end of
    the quota is read in part. With ``whole`` no document is cut; the last is
    read if over half of it lies in the quota. No document is read more than
    ``most`` times (rounded up). The result depends on the rows and the seed
    only. A null text has no words; documents without words are left out, as
    are all if no text has words. A null source is a source. Repeated rows count
    as rows of their own.
    """
    sized = materialise(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *row_keys(), F.monotonically_increasing_id().alias("row")),
        "document-sizes",
    )
    # One number for each source, null included, to group and join by.
    sized = sized.withColumn("source_key", F.xxhash64("source", F.col("source").isNull()))
    sizes = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    sources = materialise(source_targets(sizes, list(weights), share, most, least), "source-targets").withColumn(
        "source_key", F.xxhash64("source", F.col("source").isNull())
    )
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    block_words = max(1.0, total / (shards * blocks_per_shard))
    sources = sources.withColumns({"quota": F.round("target").cast("long"), "blocks": F.greatest(F.lit(1), F.round(F.col("target") / block_words)).cast("int")})

    buckets = max(1, sized.count() // BUCKET_ROWS)
    order = F.xxhash64(F.lit(seed), "key_a", "key_b")
    placed = sized.withColumn("order", order).withColumn("bucket", F.floor((F.col("order") / 2.0**64 + 0.5) * buckets))
    filled = placed.groupBy("source_key", "bucket").agg(F.sum("size").alias("filled"))
    offsets = filled.select("source_key", "bucket", F.coalesce(F.sum("filled").over(_before(["bucket"], "source_key")), F.lit(0)).alias("offset"))
    inside = F.coalesce(F.sum("size").over(_before(["order", "doc_id", "row"], "source_key", "bucket")), F.lit(0))
    strip = (
        placed.withColumn("inside", inside)
        .join(offsets, ["source_key", "bucket"])
        .join(sources.drop("source"), "source_key")
        .withColumn("start", F.col("offset") + F.col("inside"))
    )
    turns = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most)))).alias("turn")
    read = strip.select("*", turns).withColumn("at", F.col("start") + F.col("turn") * F.col("source_size"))
    left = F.col("quota") - F.col("at")
    words = F.when(left * 2 > F.col("size"), F.col("size")).otherwise(0) if whole else F.greatest(F.lit(0), F.least("size", left))
    read = read.withColumn("words", words).filter((F.col("words") > 0) | (F.col("turn") == 0))
    block = F.when(F.col("words") > 0, F.least(F.col("blocks") - 1, F.floor(F.col("at") * F.col("blocks") / F.greatest(F.lit(1), F.col("quota")))).cast("int"))
    dealt = read.withColumn("block", block).join(deal_blocks(sources, shards, seed), ["source_key", "block"], "left")
    return _shuffled(dealt, seed).select("doc_id", "size", "source", "source_size", "target", "turn", "words", "shard", "slot", "row", "key_a", "key_b")


def _shuffled(dealt: DataFrame, seed: int) -> DataFrame:
    """Order each shard by a hash; a slot is a sortable number, unique in its shard but for repeated rows."""
    return dealt.withColumn("slot", F.when(F.col("shard").isNotNull(), F.xxhash64(F.lit(seed), "shard", "turn", "key_a", "key_b")))


def draw_mixture(docs: DataFrame, **options) -> DataFrame:
    """The documents of a mixture, whole, each as often as the mix reads it; columns as given.

    Partitions hold whole output shards, in their shuffled order. Rows that
    repeat id and text are read alike.
    """
    a, b, shard, slot = (fresh_name(docs, c) for c in ("key_a", "key_b", "shard", "slot"))
    readings = mix_sources(docs, whole=True, **options).filter("words > 0").dropDuplicates(["key_a", "key_b", "turn"])
    readings = readings.select(F.col("key_a").alias(a), F.col("key_b").alias(b), F.col("shard").alias(shard), F.col("slot").alias(slot))
    first, second = row_keys()
    drawn = docs.withColumns({a: first, b: second}).join(readings, [a, b])
    return drawn.repartition(shard).sortWithinPartitions(shard, slot).select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each stored document a mixture of 1.5 times the corpus takes, and into which shards they go."""
    plan = mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
    return plan.groupBy("row").agg(
        *(F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")),
        F.sum("words").alias("taken"),
        F.first("source").alias("source"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    ).drop("row")
