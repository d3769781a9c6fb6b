"""Tell the rows of a corpus apart, and keep the rows that a decision names.

Document ids may be null or repeated, so decisions name a row by a 128-bit
key of its id and whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_keys() -> list[Column]:
    """Columns ``key_a`` and ``key_b``, which identify a document by id and text."""
    return [F.xxhash64("doc_id", "text").alias("key_a"), F.xxhash64("text", "doc_id", F.lit(1)).alias("key_b")]


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def keep_named(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose keys are in ``keys`` (key_a, key_b: no pair twice), one row for each.

    All columns stay. Of rows that repeat id and text, one stays.
    """
    a, b, turn = (fresh_name(docs, c) for c in ("key_a", "key_b", "turn"))
    first, second = row_keys()
    keyed = docs.withColumns({a: first, b: second})
    named = keyed.join(keys.select(F.col("key_a").alias(a), F.col("key_b").alias(b)), [a, b], "left_semi")
    return named.withColumn(turn, F.row_number().over(Window.partitionBy(a, b).orderBy(a))).filter(F.col(turn) == 1).select(*docs.columns)
