"""Roll-ups, scalar features and the history feature table against SQL."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskline.plans import features as FE
from riskline.operators import rollups as R

from data_paths import odd_tables, tables
from sql_compare import assert_same

CASES = [
    (FE.installment_payment_gaps, FE.INSTALLMENT_PAYMENT_GAPS_SQL),
    (FE.card_utilisation, FE.CARD_UTILISATION_SQL),
    (FE.application_domain_features, FE.APPLICATION_DOMAIN_FEATURES_SQL),
    (FE.bureau_rollup, FE.BUREAU_ROLLUP_SQL),
    (FE.previous_application_rollup, FE.PREVIOUS_APPLICATION_ROLLUP_SQL),
    (FE.installments_rollup, FE.INSTALLMENTS_ROLLUP_SQL),
    (FE.pos_cash_rollup, FE.POS_CASH_ROLLUP_SQL),
    (FE.credit_card_rollup, FE.CREDIT_CARD_ROLLUP_SQL),
    (FE.history_feature_table, FE.HISTORY_FEATURE_TABLE_SQL),
    (FE.repayment_and_affordability, FE.REPAYMENT_AND_AFFORDABILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    folder = odd_tables() if where == "odd" else tables(where)
    assert_same(job(spark, folder), sql, folder)


def test_feature_matrix_width_rows_and_values(spark):
    folder = tables("sf0.001")
    matrix = FE.build_split_matrix(spark, folder, 42).toPandas()
    assert len(set(matrix.columns) - {FE.LABEL, "split"}) == 176
    applications, bureau, payments = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("application_train", "bureau", "installments_payments"))
    assert sorted(matrix[FE.KEY]) == sorted(applications["SK_ID_CURR"])
    for row in matrix.sort_values(FE.KEY).head(5).to_dict("records"):
        credits = bureau[bureau["SK_ID_CURR"] == row[FE.KEY]]
        paid = payments[payments["SK_ID_CURR"] == row[FE.KEY]]
        for name, rows, value in (
            ("bureau_count", credits, len(credits)),
            ("bureau_days_credit_max", credits, credits["DAYS_CREDIT"].max()),
            ("inst_count", paid, len(paid)),
            ("inst_amt_payment_sum", paid, paid["AMT_PAYMENT"].sum()),
        ):
            assert row[name] == pytest.approx(value) if len(rows) else pd.isna(row[name])


def test_null_rules(spark):
    rows = [
        # made-up history rows: one applicant with only NULL debts, one NULL key
        (1, 10, "Active", None),
        (1, 11, "Closed", None),
        (None, 12, "Active", 5.0),
        (2, 13, None, 7.0),
    ]
    df = spark.createDataFrame(rows, "sk_id_curr long, sk_id_bureau long, credit_active string, amt_credit_sum_debt double")
    df = df.withColumns({c: F.lit(None).cast("double") for c in ["days_credit_enddate", "amt_credit_sum", "amt_credit_sum_overdue"]})
    df = df.withColumns({c: F.lit(None).cast("int") for c in ["days_credit", "credit_day_overdue"]})
    out = {r.sk_id_curr: r for r in R.rollup(df, R.BUREAU).collect()}
    assert set(out) == {1, 2}
    assert out[1].bureau_amt_debt_sum == 0.0
    assert out[1].bureau_amt_overdue_max is None
    assert out[1].bureau_active_count == 1 and out[1].bureau_closed_count == 1
    assert out[2].bureau_active_count == 0 and out[2].bureau_active_ratio == 0.0


def test_row_deviation_and_floor(spark):
    from riskline.functions import columns as C

    df = spark.createDataFrame([(0.2, None, 0.6, 3.0, 5.0), (0.5, 0.5, None, None, 1.0)], "a double, b double, c double, due double, paid double")
    got = df.select(
        C.row_sample_std([F.col("a"), F.col("b"), F.col("c")]).alias("s"),
        C.floor_at_zero(F.col("paid") - F.col("due")).alias("late"),
    ).collect()
    assert abs(got[0].s - 0.282842712) < 1e-6
    assert got[0].late == 2.0 and got[1].late is None


@pytest.mark.parametrize("folder", [tables("sf0.01"), odd_tables()])
def test_status_rollup_matches_sql(spark, folder):
    assert_same(FE.bureau_balance_rollup(spark, folder), FE.BUREAU_BALANCE_ROLLUP_SQL, folder, rel=1e-12)
