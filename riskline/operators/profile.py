"""Missing-value profile of a table: one aggregate job, then an unpivot.

Every column is measured in the same pass (count of NULL, or NaN for
floating columns, plus the row count); the one wide result row is turned
into one row per column inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.operators.encoding import is_missing


def missingness(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """(column_name, missing_rows, total_rows, missing_share) per column."""
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing_rows")) for i, f in enumerate(fields)])
    long = wide.select(F.col("__rows").alias("total_rows"), F.inline(pairs))
    out = long.select(
        "column_name",
        "missing_rows",
        "total_rows",
        F.try_divide(F.col("missing_rows").cast("double"), F.col("total_rows").cast("double")).alias("missing_share"),
    )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out
