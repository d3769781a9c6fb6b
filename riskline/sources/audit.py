"""Audit of declared keys and string lengths, counting violations per rule.

Primary keys: rows whose key is NULL or shared with another row, from one
grouped count per key. Foreign keys: the child is first reduced to one row
per key with its row count (a partial aggregate, so a key owning a third of
the table costs no more than any other), then left-joined with the parent's
distinct keys; the counts of keys without a parent are summed. Lengths: one
aggregate per table counts values longer than the declared number of
characters. NULL never breaks a foreign key or a length rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.sources.catalog import AUDITED_LENGTHS, KEY_RULES, STRING_LENGTHS
from riskline.sources.raw import read_table

def audited_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    train = read_table(spark, tables_dir, "application_train")
    test = read_table(spark, tables_dir, "application_test")
    tables = {"applications": train.unionByName(test, allowMissingColumns=True)}
    for name in ("bureau", "bureau_balance", "previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance"):
        tables[name] = read_table(spark, tables_dir, name)
    return tables


def primary_key_violations(df: DataFrame, column: str) -> DataFrame:
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(column).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked_rows"), F.coalesce(F.sum(bad), F.lit(0)).alias("violations"))


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    per_key = child.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    matched = per_key.join(keys.withColumn("__found", F.lit(True)), on=column, how="left")
    orphan = F.col(column).isNotNull() & F.col("__found").isNull()
    return matched.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("checked_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n")).otherwise(F.lit(0))), F.lit(0)).alias("violations"),
    )


def length_violations(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    present = {c: n for c, n in limits.items() if c in df.columns}
    exprs = [F.count(F.lit(1)).alias("__rows")]
    exprs += [F.count_if(F.char_length(F.col(c)) > n).alias(f"v_{c}") for c, n in present.items()]
    wide = df.agg(*exprs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("max_len"), F.col(f"v_{c}").alias("violations")) for c, n in present.items()])
    return wide.select(F.col("__rows").alias("checked_rows"), F.inline(pairs))


def audit(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for rule in KEY_RULES:
        if rule.rule == "primary_key":
            counts = primary_key_violations(tables[rule.table], rule.column)
            ref = F.lit(None).cast("string")
        else:
            parent_key = next(k.column for k in KEY_RULES if k.rule == "primary_key" and k.table == rule.ref_table)
            counts = foreign_key_violations(tables[rule.table], rule.column, tables[rule.ref_table], parent_key)
            ref = F.lit(rule.ref_table)
        parts.append(
            counts.select(
                F.lit(rule.rule).alias("rule"),
                F.lit(rule.table).alias("table_name"),
                F.lit(rule.column).alias("column_name"),
                ref.alias("ref_table"),
                F.lit(None).cast("int").alias("max_len"),
                F.col("checked_rows").cast("bigint"),
                F.col("violations").cast("bigint"),
            )
        )
    for table, stored in AUDITED_LENGTHS.items():
        limits = STRING_LENGTHS.get(stored, {})
        if not any(c in tables[table].columns for c in limits):
            continue
        lengths = length_violations(tables[table], limits)
        parts.append(
            lengths.select(
                F.lit("max_length").alias("rule"),
                F.lit(table).alias("table_name"),
                "column_name",
                F.lit(None).cast("string").alias("ref_table"),
                F.col("max_len").cast("int"),
                F.col("checked_rows").cast("bigint"),
                F.col("violations").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def audit_table_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per declared key and length rule across the loan tables."""
    return audit(spark, audited_tables(spark, tables_dir))
