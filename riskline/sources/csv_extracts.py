"""Loan extracts as CSV files: typed loading, and proof that tables hold the same rows.

Files have a header. Columns are found by their names, in any order and case, and
every value is read as text first: an empty field or one of the usual markers
of a missing value becomes NULL, whatever the column's type, and the rest takes the
declared type. A number that can't be read stops the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.sources.raw import is_float, nan_to_null
from riskline.sources.schemas import declared_types

# Fields that stand for a missing value, besides the empty one.
MISSING_MARKERS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Quotes inside a field are doubled, and a quoted field may hold line breaks.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8"}

REPORT_SCHEMA = "source string, column_name string, column_type string, loaded_rows bigint, missing_rows bigint, rows_match boolean"


def present(text: Column) -> Column:
    """The text, or NULL where it stands for a missing value."""
    return F.when(~text.isin("", *MISSING_MARKERS), text)


def bind_columns(found: list[str], table: str) -> dict[str, str]:
    """The header name of each declared column; raises if one is absent, undeclared or repeated."""
    declared = declared_types(table)
    by_name = {name.lower(): name for name in found}
    if len(by_name) < len(found) or set(by_name) != set(declared):
        differing = sorted(set(by_name) ^ set(declared)) or "repeated names"
        raise ValueError(f"the header of {table} doesn't match its declared columns: {differing}")
    return {name: by_name[name] for name in declared}


def read_csv_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one extract from a CSV file, or a folder of files with the same header, with its declared types."""
    header = spark.read.options(**CSV_FORMAT).csv(path).columns
    columns, types = bind_columns(header, table), declared_types(table)
    as_text = ", ".join(f"`{name}` string" for name in header)
    # With enforceSchema off, a file whose header differs from the first one's stops the load.
    rows = spark.read.options(**CSV_FORMAT, enforceSchema=False).schema(as_text).csv(path)
    return rows.select(*(present(F.col(f"`{found}`")).cast(types[name]).alias(name) for name, found in columns.items()))


def with_declared_types(df: DataFrame, table: str) -> DataFrame:
    """A typed table under the same rules: names, missing values and types as after loading from CSV."""
    types, fields = declared_types(table), {f.name: f.dataType for f in df.schema.fields}

    def value(found: str) -> Column:
        column = F.col(f"`{found}`")
        if fields[found].typeName() == "string":
            return present(column)
        return nan_to_null(column) if is_float(fields[found]) else column

    return df.select(*(value(found).cast(types[name]).alias(name) for name, found in bind_columns(df.columns, table).items()))


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables with the same columns hold the same rows, repeats counted.

    Rows are compared by SHA-256 of their values and counted before the shuffle.
    """
    signed = [
        df.select(F.sha2(F.to_json(F.struct(*left.columns)), 256).alias("row"), F.lit(sign).alias("sign")) for df, sign in ((left, 1), (right, -1))
    ]
    return signed[0].union(signed[1]).groupBy("row").agg(F.sum("sign").alias("more")).filter(F.col("more") != 0).isEmpty()


def load_report(source: str, loaded: DataFrame, expected: DataFrame) -> list[tuple]:
    """One row for each column (see ``REPORT_SCHEMA``): rows loaded, values missing, and whether all rows are as expected."""
    missing = [F.count_if(F.col(name).isNull()).alias(name) for name in loaded.columns]
    counts = loaded.agg(F.count(F.lit(1)).alias("loaded rows"), *missing).first()
    match = same_rows(loaded, expected)
    return [(source, name, type_name, counts["loaded rows"], counts[name], match) for name, type_name in loaded.dtypes]
