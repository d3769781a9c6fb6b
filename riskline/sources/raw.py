"""Reading the raw loan extracts.

Every extract arrives with upper-case headers and may carry NaN where a
value is missing. All jobs see the tables the same way: column names
lower-cased and NaN turned into SQL NULL, so that NULL is the only missing
marker downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.session import table_path

# The eight raw extracts of a loan book, by table name.
LOAN_TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)

FLOAT_TYPES = (T.DoubleType, T.FloatType)


def is_float(data_type: T.DataType) -> bool:
    return isinstance(data_type, FLOAT_TYPES)


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def nan_to_null(col: Column) -> Column:
    """NULL where the value is NaN, else the value."""
    return F.nanvl(col, F.lit(None).cast("double"))


def normalise(df: DataFrame) -> DataFrame:
    """Lower-case every column name and store NaN as NULL, in one projection."""
    exprs = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if is_float(field.dataType):
            col = nan_to_null(col).cast(field.dataType)
        exprs.append(col.alias(field.name.lower()))
    return df.select(*exprs)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one extract from a folder of Parquet tables, normalised."""
    return normalise(spark.read.parquet(table_path(tables_dir, name)))


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one extract as stored, without normalisation."""
    return spark.read.parquet(table_path(tables_dir, name))
