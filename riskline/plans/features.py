"""The applicant feature matrix: applications, history roll-ups, ratios.

The whole matrix is one lazy plan. Each history table is aggregated to
one row per applicant first (aggregation before join, so no join fans
out), then the roll-ups are left-joined on ``sk_id_curr``. Every roll-up
leaves its exchange hash-partitioned on the key, so the chain of joins
re-uses that partitioning instead of shuffling again; AQE turns joins with
small sides into broadcast joins at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions import columns as C
from riskline.operators import rollups as R
from riskline.operators.split import stratified_split
from riskline.session import job_dir
from riskline.sources.raw import read_table

KEY = "sk_id_curr"
LABEL = "target"


def applications(spark: SparkSession, tables_dir: str, labelled: bool = True) -> DataFrame:
    """Labelled (train) or unlabelled (test) applications, normalised."""
    return read_table(spark, tables_dir, "application_train" if labelled else "application_test")


def all_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows followed by unlabelled rows; target NULL for the latter."""
    train = applications(spark, tables_dir, True)
    test = applications(spark, tables_dir, False)
    return train.unionByName(test, allowMissingColumns=True)


def history_rollups(spark: SparkSession, tables_dir: str) -> list[tuple[R.RollupSpec, DataFrame]]:
    """The five roll-ups, each over its whole history table."""
    return [(spec, R.rollup(read_table(spark, tables_dir, spec.table), spec)) for spec in R.HISTORY_ROLLUPS]


def join_history(base: DataFrame, rollups: list[DataFrame]) -> DataFrame:
    """Left-join one-row-per-applicant roll-ups onto ``base``.

    An applicant with no history rows gets NULL in every roll-up column,
    counts included; history of applicants absent from ``base`` is ignored.
    """
    out = base
    for table in rollups:
        out = out.join(table, on=KEY, how="left")
    return out


def add_domain_features(df: DataFrame) -> DataFrame:
    """Append the score interactions and affordability ratios present."""
    return df.withColumns(C.domain_feature_exprs(df.columns))


def with_history_and_ratios(spark: SparkSession, tables_dir: str, base: DataFrame) -> DataFrame:
    joined = join_history(base, [table for _, table in history_rollups(spark, tables_dir)])
    return add_domain_features(joined)


def build_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled applications with all 46 roll-ups and 9 ratios (plus the label)."""
    return with_history_and_ratios(spark, tables_dir, applications(spark, tables_dir, True))


def build_split_matrix(spark: SparkSession, tables_dir: str, seed: int, labelled: DataFrame | None = None) -> DataFrame:
    """The feature matrix with a ``split`` column, assigned before the histories are joined.

    Its rows are the labelled applications, or those given as ``labelled``.
    """
    rows = applications(spark, tables_dir, True) if labelled is None else labelled
    return with_history_and_ratios(spark, tables_dir, stratified_split(rows, KEY, LABEL, seed=seed))


def build_scoring_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled applications with the same features, for scoring."""
    return with_history_and_ratios(spark, tables_dir, applications(spark, tables_dir, False))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def installment_payment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment row: shortfall against the instalment and days paid late."""
    df = read_table(spark, tables_dir, "installments_payments")
    return df.select(
        "sk_id_prev",
        KEY,
        "num_instalment_number",
        C.payment_diff().alias("payment_diff"),
        C.days_late().alias("days_late"),
    )


def card_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card-month row: balance as a share of the credit limit."""
    df = read_table(spark, tables_dir, "credit_card_balance")
    return df.select("sk_id_prev", KEY, "months_balance", C.utilisation().alias("utilisation"))


def application_domain_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application (labelled or not): the nine ratio features."""
    apps = all_applications(spark, tables_dir)
    exprs = C.domain_feature_exprs(apps.columns)
    return apps.select(KEY, *[exprs[name].alias(name) for name in C.DOMAIN_FEATURES])


def _rollup_job(spec: R.RollupSpec):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return R.rollup(read_table(spark, tables_dir, spec.table), spec)

    job.__name__ = job.__qualname__ = spec.table + "_rollup"
    job.__doc__ = f"One row per applicant of {spec.table}: {', '.join(spec.output_columns)}."
    return job


bureau_rollup = _rollup_job(R.BUREAU)
previous_application_rollup = _rollup_job(R.PREVIOUS_APPLICATIONS)
installments_rollup = _rollup_job(R.INSTALLMENTS)
pos_cash_rollup = _rollup_job(R.POS_CASH)
credit_card_rollup = _rollup_job(R.CREDIT_CARD)


def history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five roll-ups on every application, labelled or not (lazy plan)."""
    apps = all_applications(spark, tables_dir).select(KEY, F.col(LABEL).cast("smallint").alias(LABEL))
    return join_history(apps, [table for _, table in history_rollups(spark, tables_dir)]).select(
        KEY, LABEL, *R.history_columns()
    )


def write_keyed_table(df: DataFrame, path: str, key: str = KEY) -> None:
    """Write a new table sorted by key within each file.

    Sorted files carry tight min/max statistics per row group, so a lookup
    or join on the key skips most of the table.
    """
    df.sortWithinPartitions(key).write.parquet(path)


def history_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialise the per-applicant history feature table and read it back."""
    path = job_dir(spark, tables_dir, "history_features", uuid.uuid4().hex)
    write_keyed_table(history_features(spark, tables_dir), path)
    return spark.read.parquet(path)


def repayment_and_affordability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each labelled applicant: repayment history and loan stretch."""
    apps = applications(spark, tables_dir, True)
    inst = R.rollup(read_table(spark, tables_dir, "installments_payments"), R.INSTALLMENTS)
    ratios = C.domain_feature_exprs(apps.columns)
    base = apps.select(
        KEY,
        F.col(LABEL).cast("smallint").alias(LABEL),
        ratios["credit_income_ratio"].alias("credit_income_ratio"),
        ratios["annuity_income_ratio"].alias("annuity_income_ratio"),
        ratios["credit_term"].alias("credit_term"),
    )
    joined = base.join(
        inst.select(KEY, "inst_count", "inst_days_late_mean", "inst_days_late_sum", "inst_payment_ratio"),
        on=KEY,
        how="left",
    )
    return joined.select(
        KEY,
        LABEL,
        "inst_count",
        "inst_days_late_mean",
        "inst_days_late_sum",
        "inst_payment_ratio",
        "credit_income_ratio",
        "annuity_income_ratio",
        "credit_term",
    )


# ---------------------------------------------------------------------------
# The same results as SQL (DuckDB) over the raw tables by name, for the tests.
# ---------------------------------------------------------------------------

INSTALLMENT_PAYMENT_GAPS_SQL = """
SELECT sk_id_prev, sk_id_curr, num_instalment_number,
       nullif(amt_payment, 'NaN'::double) - nullif(amt_instalment, 'NaN'::double) AS payment_diff,
       CASE WHEN nullif(days_entry_payment, 'NaN'::double) - nullif(days_instalment, 'NaN'::double) > 0
            THEN nullif(days_entry_payment, 'NaN'::double) - nullif(days_instalment, 'NaN'::double)
            WHEN nullif(days_entry_payment, 'NaN'::double) - nullif(days_instalment, 'NaN'::double) IS NULL THEN NULL
            ELSE 0.0 END AS days_late
FROM installments_payments
"""

CARD_UTILISATION_SQL = """
SELECT sk_id_prev, sk_id_curr, months_balance,
       nullif(amt_balance, 'NaN'::double) / nullif(nullif(amt_credit_limit_actual, 'NaN'::double) + 1e-9, 0) AS utilisation
FROM credit_card_balance
"""

_APPS_SQL = """
apps AS (
  SELECT sk_id_curr,
         nullif(ext_source_1, 'NaN'::double) AS e1, nullif(ext_source_2, 'NaN'::double) AS e2,
         nullif(ext_source_3, 'NaN'::double) AS e3,
         nullif(amt_income_total, 'NaN'::double) AS income, nullif(amt_credit, 'NaN'::double) AS credit,
         nullif(amt_annuity, 'NaN'::double) AS annuity, nullif(amt_goods_price, 'NaN'::double) AS goods,
         days_birth, days_employed
  FROM (SELECT sk_id_curr, ext_source_1, ext_source_2, ext_source_3, amt_income_total, amt_credit,
               amt_annuity, amt_goods_price, days_birth, days_employed FROM application_train
        UNION ALL
        SELECT sk_id_curr, ext_source_1, ext_source_2, ext_source_3, amt_income_total, amt_credit,
               amt_annuity, amt_goods_price, days_birth, days_employed FROM application_test)
)"""

APPLICATION_DOMAIN_FEATURES_SQL = (
    "WITH"
    + _APPS_SQL
    + """
SELECT sk_id_curr,
       e2 * e3 AS ext_source_prod23,
       e1 * e2 * e3 AS ext_source_prod123,
       (e1 + e2 + e3) / 3 AS ext_source_mean,
       (SELECT stddev_samp(v) FROM (VALUES (e1), (e2), (e3)) t(v)) AS ext_source_std,
       credit / nullif(income + 1, 0) AS credit_income_ratio,
       annuity / nullif(income + 1, 0) AS annuity_income_ratio,
       annuity / nullif(credit + 1, 0) AS credit_term,
       goods / nullif(credit + 1, 0) AS goods_credit_ratio,
       days_employed::double / nullif(days_birth + 1, 0) AS employed_to_age_ratio
FROM apps
"""
)


def _nn(column: str) -> str:
    return f"nullif({column}, 'NaN'::double)"


BUREAU_ROLLUP_SQL = f"""
SELECT sk_id_curr,
       count(sk_id_bureau) AS bureau_count,
       count(*) FILTER (WHERE credit_active = 'Active') AS bureau_active_count,
       count(*) FILTER (WHERE credit_active = 'Closed') AS bureau_closed_count,
       max(days_credit) AS bureau_days_credit_max,
       avg(days_credit) AS bureau_days_credit_mean,
       max({_nn('days_credit_enddate')}) AS bureau_days_enddate_max,
       max(credit_day_overdue) AS bureau_days_overdue_max,
       coalesce(sum({_nn('amt_credit_sum')}), 0) AS bureau_amt_credit_sum,
       avg({_nn('amt_credit_sum')}) AS bureau_amt_credit_mean,
       coalesce(sum({_nn('amt_credit_sum_debt')}), 0) AS bureau_amt_debt_sum,
       max({_nn('amt_credit_sum_overdue')}) AS bureau_amt_overdue_max,
       count(*) FILTER (WHERE credit_active = 'Active') / nullif(count(sk_id_bureau), 0)::double AS bureau_active_ratio
FROM bureau WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

PREVIOUS_APPLICATION_ROLLUP_SQL = f"""
SELECT sk_id_curr,
       count(sk_id_prev) AS prev_count,
       count(*) FILTER (WHERE name_contract_status = 'Approved') AS prev_approved_count,
       count(*) FILTER (WHERE name_contract_status = 'Refused') AS prev_refused_count,
       avg({_nn('amt_credit')}) AS prev_amt_credit_mean,
       max({_nn('amt_credit')}) AS prev_amt_credit_max,
       max(days_decision) AS prev_days_decision_max,
       avg(days_decision) AS prev_days_decision_mean,
       avg({_nn('cnt_payment')}) AS prev_cnt_payment_mean,
       count(*) FILTER (WHERE name_contract_status = 'Approved') / nullif(count(sk_id_prev), 0)::double AS prev_approval_rate
FROM previous_application WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

INSTALLMENTS_ROLLUP_SQL = f"""
WITH gaps AS (
  SELECT sk_id_curr, num_instalment_number,
         {_nn('amt_payment')} AS amt_payment, {_nn('amt_instalment')} AS amt_instalment,
         {_nn('amt_payment')} - {_nn('amt_instalment')} AS payment_diff,
         CASE WHEN {_nn('days_entry_payment')} - {_nn('days_instalment')} > 0
              THEN {_nn('days_entry_payment')} - {_nn('days_instalment')}
              WHEN {_nn('days_entry_payment')} - {_nn('days_instalment')} IS NULL THEN NULL
              ELSE 0.0 END AS days_late
  FROM installments_payments WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr,
       count(num_instalment_number) AS inst_count,
       max(days_late) AS inst_days_late_max,
       avg(days_late) AS inst_days_late_mean,
       coalesce(sum(days_late), 0) AS inst_days_late_sum,
       avg(payment_diff) AS inst_payment_diff_mean,
       min(payment_diff) AS inst_payment_diff_min,
       coalesce(sum(amt_payment), 0) AS inst_amt_payment_sum,
       coalesce(sum(amt_instalment), 0) AS inst_amt_instalment_sum,
       coalesce(sum(amt_payment), 0) / nullif(coalesce(sum(amt_instalment), 0) + 1e-9, 0) AS inst_payment_ratio
FROM gaps GROUP BY sk_id_curr
"""

POS_CASH_ROLLUP_SQL = """
SELECT sk_id_curr,
       count(months_balance) AS pos_count,
       min(months_balance) AS pos_months_balance_min,
       max(sk_dpd) AS pos_sk_dpd_max,
       avg(sk_dpd) AS pos_sk_dpd_mean,
       max(sk_dpd_def) AS pos_sk_dpd_def_max,
       count(*) FILTER (WHERE name_contract_status = 'Completed') AS pos_completed_count,
       count(*) FILTER (WHERE name_contract_status = 'Active') AS pos_active_count,
       count(*) FILTER (WHERE name_contract_status = 'Completed') / nullif(count(months_balance), 0)::double AS pos_completed_ratio
FROM pos_cash_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

CREDIT_CARD_ROLLUP_SQL = f"""
WITH cards AS (
  SELECT sk_id_curr, months_balance, sk_dpd, {_nn('amt_balance')} AS amt_balance,
         {_nn('amt_drawings_current')} AS amt_drawings_current,
         {_nn('amt_balance')} / nullif({_nn('amt_credit_limit_actual')} + 1e-9, 0) AS utilisation
  FROM credit_card_balance WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr,
       count(months_balance) AS cc_count,
       max(utilisation) AS cc_utilisation_max,
       avg(utilisation) AS cc_utilisation_mean,
       max(amt_balance) AS cc_amt_balance_max,
       avg(amt_balance) AS cc_amt_balance_mean,
       avg(amt_drawings_current) AS cc_amt_drawings_mean,
       max(sk_dpd) AS cc_sk_dpd_max,
       avg(sk_dpd) AS cc_sk_dpd_mean
FROM cards GROUP BY sk_id_curr
"""

HISTORY_FEATURE_TABLE_SQL = f"""
WITH apps AS (
  SELECT sk_id_curr, target::smallint AS target FROM application_train
  UNION ALL SELECT sk_id_curr, NULL::smallint FROM application_test
),
b AS ({BUREAU_ROLLUP_SQL}), p AS ({PREVIOUS_APPLICATION_ROLLUP_SQL}), i AS ({INSTALLMENTS_ROLLUP_SQL}),
pc AS ({POS_CASH_ROLLUP_SQL}), cc AS ({CREDIT_CARD_ROLLUP_SQL})
SELECT apps.sk_id_curr, apps.target,
       {', '.join('b.' + c for c in R.BUREAU.output_columns)},
       {', '.join('p.' + c for c in R.PREVIOUS_APPLICATIONS.output_columns)},
       {', '.join('i.' + c for c in R.INSTALLMENTS.output_columns)},
       {', '.join('pc.' + c for c in R.POS_CASH.output_columns)},
       {', '.join('cc.' + c for c in R.CREDIT_CARD.output_columns)}
FROM apps
LEFT JOIN b ON apps.sk_id_curr = b.sk_id_curr
LEFT JOIN p ON apps.sk_id_curr = p.sk_id_curr
LEFT JOIN i ON apps.sk_id_curr = i.sk_id_curr
LEFT JOIN pc ON apps.sk_id_curr = pc.sk_id_curr
LEFT JOIN cc ON apps.sk_id_curr = cc.sk_id_curr
"""

REPAYMENT_AND_AFFORDABILITY_SQL = f"""
WITH i AS ({INSTALLMENTS_ROLLUP_SQL}),
a AS (
  SELECT sk_id_curr, target::smallint AS target,
         nullif(amt_income_total, 'NaN'::double) AS income, nullif(amt_credit, 'NaN'::double) AS credit,
         nullif(amt_annuity, 'NaN'::double) AS annuity
  FROM application_train
)
SELECT a.sk_id_curr, a.target, i.inst_count, i.inst_days_late_mean, i.inst_days_late_sum, i.inst_payment_ratio,
       credit / nullif(income + 1, 0) AS credit_income_ratio,
       annuity / nullif(income + 1, 0) AS annuity_income_ratio,
       annuity / nullif(credit + 1, 0) AS credit_term
FROM a LEFT JOIN i ON a.sk_id_curr = i.sk_id_curr
"""


def bureau_balance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly status of outside credits, one row for each applicant with any.

    Months are first added up by credit, so that only one row for each credit is joined to its applicant.
    """
    months = read_table(spark, tables_dir, "bureau_balance")
    bucket = F.when(F.col("status").isin("0", "1", "2", "3", "4", "5"), F.col("status").cast("int"))
    credits = months.withColumn("bucket", bucket).groupBy("sk_id_bureau").agg(
        F.count(F.lit(1)).alias("months"),
        F.min("months_balance").alias("first_month"),
        F.count_if(F.col("bucket") > 0).alias("overdue"),
        F.max("bucket").alias("worst"),
        F.max(F.when(F.col("bucket") > 0, F.col("months_balance"))).alias("last_overdue"),
    )
    owners = read_table(spark, tables_dir, "bureau").select("sk_id_bureau", KEY).distinct()
    total = credits.join(owners, "sk_id_bureau").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("bb_credit_count"),
        F.sum("months").alias("bb_month_count"),
        F.min("first_month").alias("bb_months_balance_min"),
        F.sum("overdue").alias("bb_overdue_count"),
        F.max("worst").alias("bb_status_max"),
        F.max("last_overdue").alias("bb_last_overdue_month"),
    )
    ratio = (F.col("bb_overdue_count") / F.col("bb_month_count")).alias("bb_overdue_ratio")
    return total.select(KEY, "bb_credit_count", "bb_month_count", "bb_months_balance_min", "bb_overdue_count", ratio, "bb_status_max", "bb_last_overdue_month")


BUREAU_BALANCE_ROLLUP_SQL = """
SELECT b.sk_id_curr,
       count(DISTINCT m.sk_id_bureau) AS bb_credit_count,
       count(*) AS bb_month_count,
       min(m.months_balance) AS bb_months_balance_min,
       count(*) FILTER (m.status IN ('1', '2', '3', '4', '5')) AS bb_overdue_count,
       count(*) FILTER (m.status IN ('1', '2', '3', '4', '5')) / count(*) AS bb_overdue_ratio,
       max(CASE WHEN m.status IN ('0', '1', '2', '3', '4', '5') THEN m.status::int END) AS bb_status_max,
       max(m.months_balance) FILTER (m.status IN ('1', '2', '3', '4', '5')) AS bb_last_overdue_month
FROM bureau_balance m
JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) b USING (sk_id_bureau)
GROUP BY b.sk_id_curr
"""
