"""Per-applicant roll-ups of the credit-history tables.

Each roll-up is declared as data: a key, a list of (output, aggregate,
input) and a list of ratios computed from the aggregates. It runs as one
``groupBy(key).agg(...)`` whose aggregates are all algebraic (count, sum,
min, max, mean), so Spark combines them map-side before the shuffle. A hot
applicant who owns a large share of a history table therefore sends one
partial row per map task, not its raw rows, and the result does not depend
on how skewed the key is.

Null rules: counts count non-null values; the sum of an all-NULL group is
0 (coalesced before any join, so a missing applicant still gets NULL);
means, minima and maxima of an all-NULL group are NULL; a NULL status
matches no status; rows with a NULL key are dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions import columns as C

KEY = "sk_id_curr"


@dataclass(frozen=True)
class Agg:
    """One output column of a roll-up."""

    name: str
    kind: str  # count, count_eq, sum, mean, min, max
    column: str
    value: str | None = None  # compared value for count_eq


@dataclass(frozen=True)
class Ratio:
    """numerator / (denominator + epsilon), computed after aggregation."""

    name: str
    numerator: str
    denominator: str
    epsilon: float = 0.0


@dataclass(frozen=True)
class RollupSpec:
    table: str
    aggs: tuple[Agg, ...]
    ratios: tuple[Ratio, ...] = ()
    derived: tuple[tuple[str, Callable[[], Column]], ...] = ()

    @property
    def output_columns(self) -> list[str]:
        names = [a.name for a in self.aggs] + [r.name for r in self.ratios]
        return names


def _agg_expr(agg: Agg) -> Column:
    c = C.col(agg.column)
    if agg.kind == "count":
        return F.count(c)
    if agg.kind == "count_eq":
        return F.count_if(c == F.lit(agg.value))
    if agg.kind == "sum":
        return F.coalesce(F.sum(c.cast("double")), F.lit(0.0))
    if agg.kind == "mean":
        return F.avg(c.cast("double"))
    if agg.kind == "min":
        return F.min(c)
    if agg.kind == "max":
        return F.max(c)
    raise ValueError(f"unknown aggregate {agg.kind}")


def rollup(df: DataFrame, spec: RollupSpec, key: str = KEY) -> DataFrame:
    """Run a declared roll-up: one row per non-null key of ``df``."""
    source = df.filter(C.col(key).isNotNull())
    if spec.derived:
        source = source.withColumns({name: make() for name, make in spec.derived})
    aggregated = source.groupBy(key).agg(*[_agg_expr(a).alias(a.name) for a in spec.aggs])
    ratio_exprs = [
        C.safe_div(
            C.dbl(r.numerator),
            C.dbl(r.denominator) + F.lit(r.epsilon) if r.epsilon else C.dbl(r.denominator),
        ).alias(r.name)
        for r in spec.ratios
    ]
    return aggregated.select(key, *[a.name for a in spec.aggs], *ratio_exprs)


BUREAU = RollupSpec(
    table="bureau",
    aggs=(
        Agg("bureau_count", "count", "sk_id_bureau"),
        Agg("bureau_active_count", "count_eq", "credit_active", "Active"),
        Agg("bureau_closed_count", "count_eq", "credit_active", "Closed"),
        Agg("bureau_days_credit_max", "max", "days_credit"),
        Agg("bureau_days_credit_mean", "mean", "days_credit"),
        Agg("bureau_days_enddate_max", "max", "days_credit_enddate"),
        Agg("bureau_days_overdue_max", "max", "credit_day_overdue"),
        Agg("bureau_amt_credit_sum", "sum", "amt_credit_sum"),
        Agg("bureau_amt_credit_mean", "mean", "amt_credit_sum"),
        Agg("bureau_amt_debt_sum", "sum", "amt_credit_sum_debt"),
        Agg("bureau_amt_overdue_max", "max", "amt_credit_sum_overdue"),
    ),
    ratios=(Ratio("bureau_active_ratio", "bureau_active_count", "bureau_count"),),
)

PREVIOUS_APPLICATIONS = RollupSpec(
    table="previous_application",
    aggs=(
        Agg("prev_count", "count", "sk_id_prev"),
        Agg("prev_approved_count", "count_eq", "name_contract_status", "Approved"),
        Agg("prev_refused_count", "count_eq", "name_contract_status", "Refused"),
        Agg("prev_amt_credit_mean", "mean", "amt_credit"),
        Agg("prev_amt_credit_max", "max", "amt_credit"),
        Agg("prev_days_decision_max", "max", "days_decision"),
        Agg("prev_days_decision_mean", "mean", "days_decision"),
        Agg("prev_cnt_payment_mean", "mean", "cnt_payment"),
    ),
    ratios=(Ratio("prev_approval_rate", "prev_approved_count", "prev_count"),),
)

INSTALLMENTS = RollupSpec(
    table="installments_payments",
    aggs=(
        Agg("inst_count", "count", "num_instalment_number"),
        Agg("inst_days_late_max", "max", "days_late"),
        Agg("inst_days_late_mean", "mean", "days_late"),
        Agg("inst_days_late_sum", "sum", "days_late"),
        Agg("inst_payment_diff_mean", "mean", "payment_diff"),
        Agg("inst_payment_diff_min", "min", "payment_diff"),
        Agg("inst_amt_payment_sum", "sum", "amt_payment"),
        Agg("inst_amt_instalment_sum", "sum", "amt_instalment"),
    ),
    ratios=(
        Ratio(
            "inst_payment_ratio",
            "inst_amt_payment_sum",
            "inst_amt_instalment_sum",
            C.PAYMENT_RATIO_EPSILON,
        ),
    ),
    derived=(("payment_diff", C.payment_diff), ("days_late", C.days_late)),
)

POS_CASH = RollupSpec(
    table="pos_cash_balance",
    aggs=(
        Agg("pos_count", "count", "months_balance"),
        Agg("pos_months_balance_min", "min", "months_balance"),
        Agg("pos_sk_dpd_max", "max", "sk_dpd"),
        Agg("pos_sk_dpd_mean", "mean", "sk_dpd"),
        Agg("pos_sk_dpd_def_max", "max", "sk_dpd_def"),
        Agg("pos_completed_count", "count_eq", "name_contract_status", "Completed"),
        Agg("pos_active_count", "count_eq", "name_contract_status", "Active"),
    ),
    ratios=(Ratio("pos_completed_ratio", "pos_completed_count", "pos_count"),),
)

CREDIT_CARD = RollupSpec(
    table="credit_card_balance",
    aggs=(
        Agg("cc_count", "count", "months_balance"),
        Agg("cc_utilisation_max", "max", "utilisation"),
        Agg("cc_utilisation_mean", "mean", "utilisation"),
        Agg("cc_amt_balance_max", "max", "amt_balance"),
        Agg("cc_amt_balance_mean", "mean", "amt_balance"),
        Agg("cc_amt_drawings_mean", "mean", "amt_drawings_current"),
        Agg("cc_sk_dpd_max", "max", "sk_dpd"),
        Agg("cc_sk_dpd_mean", "mean", "sk_dpd"),
    ),
    derived=(("utilisation", C.utilisation),),
)

# The five history roll-ups, in the order their columns join the feature matrix.
HISTORY_ROLLUPS = (BUREAU, PREVIOUS_APPLICATIONS, INSTALLMENTS, POS_CASH, CREDIT_CARD)


def history_columns() -> list[str]:
    """The 46 roll-up output columns in feature-matrix order."""
    return [name for spec in HISTORY_ROLLUPS for name in spec.output_columns]
