"""Load the raw extracts into typed tables and report rows per input.

Each manifest entry is read from a Parquet table or a CSV file, normalised (lower-case names, NaN as NULL),
cast to the declared types and written as Parquet, replacing or appending
as the manifest says. Rows are counted by an ``Observation`` on the write
itself, so the count costs no second pass. Absent inputs are skipped and
reported. Because the first write to a table replaces it, running the load
again leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskline.session import job_dir, path_exists, table_path
from riskline.sources.catalog import DECIMAL_AMOUNTS, DECIMAL_TYPE, MANIFEST, ManifestEntry
from riskline.sources.csv_extracts import read_csv_extract
from riskline.sources.raw import normalise

REPORT_SCHEMA = "source string, target_table string, mode string, status string, rows bigint"


def declared(df: DataFrame, target_table: str) -> DataFrame:
    """Normalise an extract and apply the declared column types."""
    out = normalise(df)
    if target_table == "applications":
        casts = {c: F.col(c).cast(DECIMAL_TYPE) for c in DECIMAL_AMOUNTS if c in out.columns}
        out = out.withColumns(casts)
    return out


def load_entry(spark: SparkSession, tables_dir: str, warehouse: str, entry: ManifestEntry, columns: list[tuple[str, str]] | None = None) -> tuple:
    """Load one extract. With ``columns``, those of the table so far, it is appended; else it replaces the table."""
    source, as_csv = table_path(tables_dir, entry.source), f"{tables_dir.rstrip('/')}/{entry.source}.csv"
    if path_exists(spark, source):
        df = declared(spark.read.parquet(source), entry.target_table)
    elif path_exists(spark, as_csv):
        df = read_csv_extract(spark, as_csv, entry.source)
    else:
        return (entry.source, entry.target_table, entry.mode, "skipped", None)
    if columns is not None:
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in columns])
    observation = Observation(f"rows_{entry.source}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite" if columns is None else "append").parquet(f"{warehouse}/{entry.target_table}")
    return (entry.source, entry.target_table, entry.mode, "loaded", observation.get["rows"])


def ingest_all(spark: SparkSession, tables_dir: str, warehouse: str) -> list[tuple]:
    """Run the manifest in order. The first input found for a table replaces it; the next take its columns."""
    report, written = [], {}
    for entry in MANIFEST:
        row = load_entry(spark, tables_dir, warehouse, entry, written.get(entry.target_table))
        if row[3] == "loaded" and entry.target_table not in written:
            stored = spark.read.parquet(f"{warehouse}/{entry.target_table}")
            written[entry.target_table] = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields]
        report.append(row)
    return report


def ingest_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the eight extracts into seven typed tables; one report row per input."""
    warehouse = job_dir(spark, tables_dir, "warehouse")
    return spark.createDataFrame(ingest_all(spark, tables_dir, warehouse), REPORT_SCHEMA)


INGEST_REPORT_SQL = """
SELECT 'application_train' AS source, 'applications' AS target_table, 'replace' AS mode, 'loaded' AS status, count(*) AS rows FROM application_train
UNION ALL SELECT 'application_test', 'applications', 'append', 'loaded', count(*) FROM application_test
UNION ALL SELECT 'bureau', 'bureau', 'replace', 'loaded', count(*) FROM bureau
UNION ALL SELECT 'bureau_balance', 'bureau_balance', 'replace', 'loaded', count(*) FROM bureau_balance
UNION ALL SELECT 'previous_application', 'previous_applications', 'replace', 'loaded', count(*) FROM previous_application
UNION ALL SELECT 'pos_cash_balance', 'pos_cash_balance', 'replace', 'loaded', count(*) FROM pos_cash_balance
UNION ALL SELECT 'installments_payments', 'installments_payments', 'replace', 'loaded', count(*) FROM installments_payments
UNION ALL SELECT 'credit_card_balance', 'credit_card_balance', 'replace', 'loaded', count(*) FROM credit_card_balance
"""
