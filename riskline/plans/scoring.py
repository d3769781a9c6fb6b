"""Scoring: probability, risk band and SHAP reason codes for every row.

Scoring is narrow: encode (a projection), explain (one ``mapInArrow``
pass with the broadcast ensemble), then rank each row's SHAP values inside
the row with array functions. No step shuffles, so a row scored alone or in
any batch gets the same output, and batch and stream scoring share the code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions import columns as C
from riskline.operators.treeshap import Ensemble, explain

TOP_DRIVERS = 10
PROBABILITY_DIGITS = 6


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def with_probability(df: DataFrame, ensemble: Ensemble, features_col: str = "features", with_shap: bool = True) -> DataFrame:
    """Add margin, bias, shap and the unrounded default_probability."""
    scored = explain(df, ensemble, features_col, with_shap=with_shap)
    return scored.withColumn("default_probability", sigmoid(F.col("margin")))


def ranked_drivers(names: list[str], top_n: int = TOP_DRIVERS, shap_col: str = "shap", values_col: str | None = None) -> Column:
    """Top features of each row by |SHAP|, ties to the lower feature position.

    array<struct<feature, shap_value, value>>, sorted inside the row.
    """
    name_array = F.array(*[F.lit(n) for n in names])
    shap = F.col(shap_col)
    values = F.col(values_col) if values_col else None

    def entry(i: Column) -> Column:
        v = F.element_at(shap, i + 1)
        value = F.element_at(values, i + 1) if values is not None else F.lit(None).cast("double")
        return F.struct(
            (-F.abs(v)).alias("key"), i.alias("pos"), F.element_at(name_array, i + 1).alias("feature"), v.alias("shap_value"), value.alias("value")
        )

    entries = F.transform(F.sequence(F.lit(0), F.size(shap) - 1), entry)
    top = F.slice(F.sort_array(entries), 1, top_n)
    return F.when(shap.isNull() | (F.size(shap) == 0), F.array().cast("array<struct<feature:string,shap_value:double,value:double>>")).otherwise(
        F.transform(top, lambda d: F.struct(d["feature"].alias("feature"), d["shap_value"].alias("shap_value"), d["value"].alias("value")))
    )


def response_drivers(drivers: Column) -> Column:
    """Reason codes as sent in a response: rounded value and direction."""
    return F.transform(
        drivers,
        lambda d: F.struct(
            d["feature"].alias("feature"),
            F.round(d["shap_value"], PROBABILITY_DIGITS).alias("shap_value"),
            C.direction(d["shap_value"]).alias("direction"),
        ),
    )


def response_columns(names: list[str], run_id: str, top_n: int = TOP_DRIVERS, id_col: Column | None = None) -> list[Column]:
    """application_id, rounded probability, band, run id and top_drivers."""
    prob = F.col("default_probability")
    return [
        (id_col if id_col is not None else F.col("application_id")).alias("application_id"),
        F.round(prob, PROBABILITY_DIGITS).alias("default_probability"),
        C.risk_band(prob).alias("risk_band"),
        F.lit(run_id).alias("model_run_id"),
        response_drivers(ranked_drivers(names, top_n)).alias("top_drivers"),
    ]


def response_json(df: DataFrame) -> Column:
    """The score response as one JSON object."""
    return F.to_json(
        F.struct(
            "application_id",
            "default_probability",
            "risk_band",
            "model_run_id",
            F.struct(F.col("top_drivers").alias("top_drivers")).alias("shap_explanation"),
        )
    )


def display_rows(df: DataFrame, id_col: str, probability: Column, drivers_col: str = "top_drivers") -> DataFrame:
    """Display rows for a loan officer: readable labels, signed text and probability text.

    display_order ranks one response's drivers by signed value ascending,
    ties by their rank; it is computed inside the row, with no shuffle.
    """
    keyed = F.transform(
        F.col(drivers_col), lambda d, i: F.struct(d["shap_value"].alias("v"), i.alias("pos"), d["feature"].alias("feature"))
    )
    ordered = df.select(F.col(id_col), probability.alias("__p"), F.posexplode(F.sort_array(keyed)).alias("__o", "__d"))
    return ordered.select(
        F.col(id_col),
        (F.col("__o") + 1).cast("int").alias("display_order"),
        C.display_label(F.col("__d.feature")).alias("label"),
        F.col("__d.v").alias("shap_value"),
        C.signed_text(F.col("__d.v")).alias("value_text"),
        C.percent_text(F.col("__p")).alias("probability_text"),
    )
