"""Column expressions for scalar features, bands and report text.

All of these stay inside the JVM as ordinary Spark expressions, so they
fuse into whole-stage code generation with the scans and aggregates around
them. None of them throws under ANSI mode: divisions go through
``try_divide`` and a zero denominator gives NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value of days_employed that means "never employed / not set".
EMPLOYMENT_SENTINEL = 365243

# Added to the credit limit before dividing, so a zero limit does not divide by zero.
UTILISATION_EPSILON = 1e-9
# Added to the instalment sum before dividing, for the same reason.
PAYMENT_RATIO_EPSILON = 1e-9

# Probability cut points of the risk bands: LOW below the first, MEDIUM below the second.
LOW_RISK_BELOW = 0.05
MEDIUM_RISK_BELOW = 0.15

# Names of the nine application-level domain features, in output order.
DOMAIN_FEATURES = (
    "ext_source_prod23",
    "ext_source_prod123",
    "ext_source_mean",
    "ext_source_std",
    "credit_income_ratio",
    "annuity_income_ratio",
    "credit_term",
    "goods_credit_ratio",
    "employed_to_age_ratio",
)


def col(name: str) -> Column:
    return F.col(f"`{name}`")


def dbl(name: str) -> Column:
    return col(name).cast("double")


def safe_div(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL for a zero denominator or NULL input."""
    return F.try_divide(numerator, denominator)


def floor_at_zero(value: Column) -> Column:
    """value when positive, else 0; NULL stays NULL (unlike greatest)."""
    return F.when(value.isNull(), F.lit(None)).when(value > 0, value).otherwise(F.lit(0.0))


def payment_diff() -> Column:
    """Paid minus due: negative means the instalment was underpaid."""
    return dbl("amt_payment") - dbl("amt_instalment")


def days_late() -> Column:
    """Days between due day and payment day, floored at zero."""
    return floor_at_zero(dbl("days_entry_payment") - dbl("days_instalment"))


def utilisation() -> Column:
    """Card balance as a share of its credit limit."""
    return safe_div(dbl("amt_balance"), dbl("amt_credit_limit_actual") + F.lit(UTILISATION_EPSILON))


def row_sample_std(columns: Iterable[Column]) -> Column:
    """Sample standard deviation across columns of one row, skipping NULLs.

    NULL when fewer than two values are present. The values are gathered
    into one array and reduced with higher-order functions, so each input
    column is referenced once.
    """
    present = F.filter(F.array(*columns), lambda x: x.isNotNull())

    def deviation(values: Column) -> Column:
        n = F.size(values).cast("double")
        mean = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / n
        squares = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
        return F.when(n >= 2, F.sqrt(squares / (n - 1)))

    return F.get(F.transform(F.array(present), deviation), 0)


def domain_feature_exprs(columns: Iterable[str]) -> dict[str, Column]:
    """Score interactions and affordability ratios, for the inputs present.

    A feature is emitted only when every input column it needs exists; the
    test is made on the column list, when the plan is built.
    """
    have = set(columns)
    e1, e2, e3 = dbl("ext_source_1"), dbl("ext_source_2"), dbl("ext_source_3")
    out: dict[str, Column] = {}
    if {"ext_source_2", "ext_source_3"} <= have:
        out["ext_source_prod23"] = e2 * e3
    if {"ext_source_1", "ext_source_2", "ext_source_3"} <= have:
        out["ext_source_prod123"] = e1 * e2 * e3
        out["ext_source_mean"] = (e1 + e2 + e3) / 3
        out["ext_source_std"] = row_sample_std([e1, e2, e3])
    income, credit = dbl("amt_income_total"), dbl("amt_credit")
    annuity, goods = dbl("amt_annuity"), dbl("amt_goods_price")
    if {"amt_income_total", "amt_credit"} <= have:
        out["credit_income_ratio"] = safe_div(credit, income + 1)
    if {"amt_income_total", "amt_annuity"} <= have:
        out["annuity_income_ratio"] = safe_div(annuity, income + 1)
    if {"amt_annuity", "amt_credit"} <= have:
        out["credit_term"] = safe_div(annuity, credit + 1)
    if {"amt_goods_price", "amt_credit"} <= have:
        out["goods_credit_ratio"] = safe_div(goods, credit + 1)
    if {"days_birth", "days_employed"} <= have:
        out["employed_to_age_ratio"] = safe_div(dbl("days_employed"), dbl("days_birth") + 1)
    return out


def risk_band(probability: Column) -> Column:
    """LOW, MEDIUM or HIGH from an unrounded probability; NULL stays NULL."""
    return (
        F.when(probability.isNull(), F.lit(None).cast("string"))
        .when(probability < LOW_RISK_BELOW, F.lit("LOW"))
        .when(probability < MEDIUM_RISK_BELOW, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def direction(shap_value: Column) -> Column:
    """INCREASES_RISK above zero, else DECREASES_RISK (zero included)."""
    return F.when(shap_value > 0, F.lit("INCREASES_RISK")).otherwise(F.lit("DECREASES_RISK"))


def display_label(feature: Column) -> Column:
    """Readable label: encoding prefix removed, underscores turned into spaces."""
    return F.translate(F.regexp_replace(feature, r"^(num__|cat__|bin__)", ""), "_", " ")


def signed_text(value: Column) -> Column:
    """Signed value with three decimals; zero shows as +0.000."""
    rounded = F.round(value, 3)
    return F.when(rounded == 0, F.lit("+0.000")).otherwise(F.format_string("%+.3f", rounded))


def percent_text(probability: Column) -> Column:
    """Probability as a percentage with one decimal, such as 33.2%."""
    return F.concat(F.format_string("%.1f", F.round(probability * 100, 1)), F.lit("%"))
