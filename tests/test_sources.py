"""Ingest into typed tables and the key / length audit."""

from __future__ import annotations

import tempfile

import pandas as pd

from riskline.sources import audit, ingest
from riskline.sources.catalog import STRING_LENGTHS

from data_paths import odd_tables, tables
from sql_compare import assert_same


def test_ingest_report_and_idempotent_rerun(spark):
    folder = odd_tables()
    warehouse = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    first = ingest.ingest_all(spark, folder, warehouse)
    second = ingest.ingest_all(spark, folder, warehouse)
    assert first == second
    assert_same(ingest.ingest_raw_tables(spark, folder), ingest.INGEST_REPORT_SQL, folder)
    apps = spark.read.parquet(f"{warehouse}/applications")
    train = pd.read_parquet(f"{folder}/application_train.parquet")
    test = pd.read_parquet(f"{folder}/application_test.parquet")
    assert apps.count() == len(train) + len(test)
    assert dict(apps.dtypes)["amt_credit"] == "decimal(15,2)"
    assert apps.filter("target is null").count() == len(test)
    assert all(c == c.lower() for c in apps.columns)
    nan_rows = int(train["AMT_GOODS_PRICE"].isna().sum() + test["AMT_GOODS_PRICE"].isna().sum())
    assert apps.filter("amt_goods_price is null").count() == nan_rows


def test_skipped_input_is_reported(spark):
    folder = tempfile.mkdtemp(prefix="partial-", dir="/tmp")
    spark.read.parquet(f"{tables('sf0.001')}/bureau.parquet").write.parquet(f"{folder}/bureau.parquet")
    report = {r[0]: r for r in ingest.ingest_all(spark, folder, tempfile.mkdtemp(prefix="warehouse-", dir="/tmp"))}
    assert report["bureau"][3] == "loaded" and report["application_train"][3] == "skipped" and report["application_train"][4] is None


def test_audit_matches_pandas(spark):
    folder = odd_tables()
    got = {(r.rule, r.table_name, r.column_name): r for r in audit.audit_table_constraints(spark, folder).collect()}
    read = lambda name: pd.read_parquet(f"{folder}/{name}.parquet").rename(columns=str.lower)
    apps = pd.concat([read("application_train"), read("application_test")])
    bureau, prev, bb = read("bureau"), read("previous_application"), read("bureau_balance")
    inst = read("installments_payments")
    pk = apps["sk_id_curr"]
    assert got[("primary_key", "applications", "sk_id_curr")].violations == int(pk.isna().sum() + pk[pk.duplicated(keep=False)].notna().sum())
    assert got[("foreign_key", "bureau_balance", "sk_id_bureau")].violations == int((~bb["sk_id_bureau"].isin(bureau["sk_id_bureau"])).sum())
    assert got[("foreign_key", "installments_payments", "sk_id_prev")].violations == int((~inst["sk_id_prev"].isin(prev["sk_id_prev"])).sum())
    assert got[("foreign_key", "bureau", "sk_id_curr")].checked_rows == len(bureau)
    for column, limit in STRING_LENGTHS["applications"].items():
        values = apps[column].dropna()
        assert got[("max_length", "applications", column)].violations == int((values.str.len() > limit).sum())
    assert len([k for k in got if k[0] == "foreign_key"]) == 9


def test_loading_again_replaces_rows(spark, tmp_path):
    """Also where only the second of two extracts for a table exists."""
    rows = spark.createDataFrame([(1, 2.0), (2, 3.0)], "SK_ID_CURR long, AMT_CREDIT double")
    rows.write.parquet(str(tmp_path / "in" / "application_test.parquet"))
    for _ in range(2):
        ingest.ingest_all(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert spark.read.parquet(str(tmp_path / "out" / "applications")).count() == 2
