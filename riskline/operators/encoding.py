"""Fitted cleaning and encoding stages, as Spark ML Estimators and Models.

The stages run in this order: the sentinel step turns the "never employed"
day count into NULL and keeps a flag; the missingness dropper learns which
columns are too sparse; the encoder learns medians for numeric columns,
ordinal codes for two-valued columns and one-hot vocabularies, with rare
levels pooled, for the other strings. Fitting costs a few aggregate jobs,
of which the driver sees one value per column and the levels that get an output.
A transform is a projection of built-in expressions, after a join with the
pooled levels where a column has any.

Learned state lives in JSON string Params, so a fitted ``PipelineModel`` saves
and loads with Spark ML persistence and no pickle. Only the levels, of which there may
be many, are a table in shared storage that the state names.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.functions.columns import EMPLOYMENT_SENTINEL
from riskline.operators.ranking import grouped_medians
from riskline.session import write_table
from riskline.sources.raw import is_float, is_numeric, nan_to_null

# Columns that identify a row or hold the label; never model inputs.
DEFAULT_EXCLUDED = ("sk_id_curr", "target")
# Two-valued columns coded as ordinals, in output order.
BINARY_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty", "emergencystate_mode")
# Level that stands for a missing categorical value.
UNKNOWN_LEVEL = "Unknown"
FEATURES_COL = "features"
LEVELS_SCHEMA = "column_name string, level string, level_rows bigint"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def bind(value: Column, body) -> Column:
    """Evaluate ``body`` with ``value`` bound once as a lambda variable."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), 0)


def is_missing(column: Column, data_type: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    if is_float(data_type):
        return column.isNull() | F.isnan(column)
    return column.isNull()


class _JsonState(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)

    def _state(self) -> dict[str, Any]:
        return json.loads(self.getOrDefault(self.state))

    def _set_state(self, value: dict[str, Any]):
        return self._set(state=json.dumps(value))


class SentinelReplacer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replace a sentinel value with NULL and keep a 0/1 flag of where it was.

    No-op without the column. Idempotent: a flag already present is kept.
    """

    inputCol = Param(Params._dummy(), "inputCol", "column holding the sentinel", typeConverter=TypeConverters.toString)
    flagCol = Param(Params._dummy(), "flagCol", "flag column name", typeConverter=TypeConverters.toString)
    sentinel = Param(Params._dummy(), "sentinel", "value meaning not set", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "days_employed", flagCol: str = "days_employed_anom", sentinel: int = EMPLOYMENT_SENTINEL):
        super().__init__()
        self._setDefault(inputCol="days_employed", flagCol="days_employed_anom", sentinel=EMPLOYMENT_SENTINEL)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name = self.getOrDefault(self.inputCol)
        flag = self.getOrDefault(self.flagCol)
        if name not in dataset.columns:
            return dataset
        value = _q(name)
        hit = F.coalesce(value == F.lit(self.getOrDefault(self.sentinel)), F.lit(False))
        new_flag = hit.cast("byte")
        if flag in dataset.columns:
            new_flag = F.when(hit, F.lit(1).cast("byte")).otherwise(F.coalesce(_q(flag).cast("byte"), F.lit(0).cast("byte")))
        return dataset.withColumns({name: F.when(hit, F.lit(None)).otherwise(value).cast(dataset.schema[name].dataType), flag: new_flag})


class MissingnessDropper(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the columns whose missing share is strictly above a threshold."""

    threshold = Param(Params._dummy(), "threshold", "largest missing share kept", typeConverter=TypeConverters.toFloat)
    excludedCols = Param(Params._dummy(), "excludedCols", "columns never tested", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, threshold: float = 0.6, excludedCols: list[str] | None = None):
        super().__init__()
        self._setDefault(threshold=0.6, excludedCols=list(DEFAULT_EXCLUDED))
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MissingnessDropperModel":
        excluded = set(self.getOrDefault(self.excludedCols))
        fields = [f for f in dataset.schema.fields if f.name not in excluded]
        shares = missing_shares(dataset, fields)
        limit = self.getOrDefault(self.threshold)
        dropped = [(name, share) for name, share in shares if share is not None and share > limit]
        model = MissingnessDropperModel()
        model._set_state({"dropped": [n for n, _ in dropped], "shares": [s for _, s in dropped], "threshold": limit})
        return model


def missing_shares(dataset: DataFrame, fields: list[T.StructField]) -> list[tuple[str, float | None]]:
    """Share of NULL (or NaN) values per column, in one aggregate job."""
    if not fields:
        return []
    exprs = [F.count(F.lit(1)).alias("__rows")]
    exprs += [F.count_if(is_missing(_q(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    row = dataset.agg(*exprs).collect()[0]
    total = row["__rows"]
    return [(f.name, (row[f"m{i}"] / total) if total else None) for i, f in enumerate(fields)]


class MissingnessDropperModel(Model, _JsonState, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self):
        super().__init__()
        self._setDefault(state=json.dumps({"dropped": [], "shares": [], "threshold": 0.6}))

    @property
    def dropped(self) -> list[tuple[str, float]]:
        s = self._state()
        return list(zip(s["dropped"], s["shares"]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        drop = [c for c in self._state()["dropped"] if c in dataset.columns]
        return dataset.drop(*drop)


def _type_name(data_type: T.DataType) -> str:
    return data_type.simpleString()


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fill, code and one-hot encode the columns of a frame into one array.

    Numeric columns are filled with their training median; the two-valued
    columns are filled with their mode and coded by sorted level (unseen
    levels get -1); other strings become one 0/1 output per level in sorted
    order, NULL read as ``Unknown``. With more than ``maxCategories`` levels
    the most frequent ``maxCategories - 1`` keep their own output and the
    other seen levels share one pooled output; unseen levels set none.
    """

    excludedCols = Param(Params._dummy(), "excludedCols", "columns passed through", typeConverter=TypeConverters.toListString)
    binaryCols = Param(Params._dummy(), "binaryCols", "two-valued columns", typeConverter=TypeConverters.toListString)
    maxCategories = Param(Params._dummy(), "maxCategories", "outputs per categorical column", typeConverter=TypeConverters.toInt)
    medianAccuracy = Param(
        Params._dummy(), "medianAccuracy", "0 for exact medians, else percentile_approx accuracy", typeConverter=TypeConverters.toInt
    )
    outputCol = Param(Params._dummy(), "outputCol", "array<double> output column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(
        self,
        excludedCols: list[str] | None = None,
        binaryCols: list[str] | None = None,
        maxCategories: int = 20,
        medianAccuracy: int = 0,
        outputCol: str = FEATURES_COL,
    ):
        super().__init__()
        self._setDefault(
            excludedCols=list(DEFAULT_EXCLUDED), binaryCols=list(BINARY_COLUMNS), maxCategories=20, medianAccuracy=0, outputCol=FEATURES_COL
        )
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        excluded = set(self.getOrDefault(self.excludedCols))
        fields = [f for f in dataset.schema.fields if f.name not in excluded]
        binary_order = self.getOrDefault(self.binaryCols)
        string_fields = [f for f in fields if isinstance(f.dataType, T.StringType)]
        binary = [c for c in binary_order if any(f.name == c for f in string_fields)]
        categorical = [f.name for f in string_fields if f.name not in binary]
        numeric = [f for f in fields if is_numeric(f.dataType) and not isinstance(f.dataType, T.BooleanType)]

        fills = fit_medians(dataset, numeric, self.getOrDefault(self.medianAccuracy))
        levels_path = write_table(level_counts(dataset, binary, categorical), "levels")
        counts = dataset.sparkSession.read.schema(LEVELS_SCHEMA).parquet(levels_path)

        binary_state = []
        binary_rows = counts.filter(F.col("column_name").isin(binary)).collect()
        for name in binary:
            levels = sorted((r["level"], r["level_rows"]) for r in binary_rows if r["column_name"] == name)
            fill = min(levels, key=lambda item: (-item[1], item[0]))[0] if levels else None
            binary_state.append({"name": name, "levels": [lv for lv, _ in levels], "rows": [n for _, n in levels], "fill": fill})

        model = FeatureEncoderModel()
        model._set_state(
            {
                "input_schema": [[f.name, _type_name(f.dataType)] for f in fields],
                "numeric": [[f.name, fills[f.name]] for f in numeric],
                "binary": binary_state,
                "categorical": fit_vocabulary(counts, categorical, self.getOrDefault(self.maxCategories)),
                "levels": levels_path,
                "output": self.getOrDefault(self.outputCol),
            }
        )
        return model


def fit_medians(dataset: DataFrame, numeric: list[T.StructField], accuracy: int = 0) -> dict[str, float | None]:
    """Median of the non-missing values of each numeric column, in one job.

    ``accuracy`` 0 gives exact medians (the mean of the two middle values
    for an even count); a positive value uses ``percentile_approx`` whose
    rank error is at most n / accuracy, with memory bounded per column.
    """
    if not numeric:
        return {}
    values = [nan_to_null(_q(f.name).cast("double")) if is_float(f.dataType) else _q(f.name).cast("double") for f in numeric]
    if accuracy > 0:
        row = dataset.agg(*(F.percentile_approx(value, 0.5, accuracy).alias(f"q{i}") for i, value in enumerate(values))).collect()[0]
        found = {i: row[f"q{i}"] for i in range(len(numeric))}
    else:
        pairs = F.array(*(F.struct(F.lit(i).alias("column"), value.alias("value")) for i, value in enumerate(values)))
        found = {r["column"]: r["median"] for r in grouped_medians(dataset.select(F.inline(pairs)), "column", "value").collect()}
    return {f.name: None if found.get(i) is None else float(found[i]) for i, f in enumerate(numeric)}


def level_counts(dataset: DataFrame, binary: list[str], categorical: list[str]) -> DataFrame:
    """Rows per level of each string column in one grouped job: column_name, level, level_rows.

    Binary columns count their non-null values; categorical columns count
    NULL as the level ``Unknown``.
    """
    pairs = [
        F.struct(F.lit(name).alias("column_name"), (_q(name) if name in binary else F.coalesce(_q(name), F.lit(UNKNOWN_LEVEL))).alias("level"))
        for name in binary + categorical
    ]
    long = dataset.select(F.inline(F.array(*pairs))) if pairs else dataset.sparkSession.createDataFrame([], LEVELS_SCHEMA)
    return long.filter(F.col("level").isNotNull()).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("level_rows"))


def fit_vocabulary(levels: DataFrame, names: list[str], cap: int) -> list[dict[str, Any]]:
    """The levels of each column that keep an output of their own, sorted, and whether others are pooled.

    With at most ``cap`` levels all are kept. Otherwise the ``cap - 1`` most
    frequent are, the later level in sorted order winning equal counts. They are
    chosen where the counts are: no more than ``cap`` levels of a column leave the executors.
    """
    mine = levels.filter(F.col("column_name").isin(names))
    sizes = {r["column_name"]: r["count"] for r in mine.groupBy("column_name").count().collect()}
    order = Window.partitionBy("column_name").orderBy(F.desc("level_rows"), F.desc("level"))
    kept: dict[str, list[str]] = {name: [] for name in names}
    for row in mine.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= cap).collect():
        if sizes[row["column_name"]] <= cap or row["rank"] < cap:
            kept[row["column_name"]].append(row["level"])
    return [{"name": name, "kept": sorted(kept[name]), "pooled": sizes.get(name, 0) > cap} for name in names]


class FeatureEncoderModel(Model, _JsonState, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self):
        super().__init__()
        self._setDefault(state=json.dumps({"input_schema": [], "numeric": [], "binary": [], "categorical": [], "levels": "", "output": FEATURES_COL}))

    # -- fitted state, as plain Python -------------------------------------------------

    @property
    def input_columns(self) -> list[tuple[str, str]]:
        return [tuple(x) for x in self._state()["input_schema"]]

    @property
    def numeric_fills(self) -> list[tuple[str, float | None]]:
        return [tuple(x) for x in self._state()["numeric"]]

    @property
    def binary_state(self) -> list[dict[str, Any]]:
        return self._state()["binary"]

    @property
    def categorical_state(self) -> list[dict[str, Any]]:
        return self._state()["categorical"]

    def levels(self, spark: SparkSession) -> DataFrame:
        """All levels seen in fitting, with their rows; pooled levels are told from unseen ones by this table."""
        return spark.read.schema(LEVELS_SCHEMA).parquet(self._state()["levels"])

    def move_levels(self, path: str) -> None:
        """Read the levels from a copy of their table from now on."""
        self._set_state(self._state() | {"levels": path})

    def feature_names(self) -> list[tuple[str, str]]:
        """(encoded name, source column) for every output, in output order."""
        s = self._state()
        out = [(f"num__{name}", name) for name, _ in s["numeric"]]
        out += [(f"bin__{b['name']}", b["name"]) for b in s["binary"]]
        for c in s["categorical"]:
            out += [(f"cat__{c['name']}_{lv}", c["name"]) for lv in c["kept"]]
            if c["pooled"]:
                out.append((f"cat__{c['name']}_infrequent", c["name"]))
        return out

    # -- transform ---------------------------------------------------------------

    def realign(self, dataset: DataFrame) -> DataFrame:
        """Add absent fitted columns as NULL of the fitted type; keep the rest."""
        present = set(dataset.columns)
        missing = {name: F.lit(None).cast(type_name) for name, type_name in self.input_columns if name not in present}
        return dataset.withColumns(missing) if missing else dataset

    def mark_pooled(self, dataset: DataFrame) -> DataFrame:
        """Add a column for each categorical column with pooled levels: the row's level if it is one of them, else NULL.

        A join by level, without a shuffle as long as Spark finds the levels small enough to broadcast.
        """
        for i, c in enumerate(self.categorical_state):
            if c["pooled"]:
                pooled = self.levels(dataset.sparkSession).filter((F.col("column_name") == c["name"]) & ~F.col("level").isin(c["kept"]))
                pooled = pooled.select(F.col("level").alias(f"__pooled{i}"))
                dataset = dataset.join(pooled, F.coalesce(_q(c["name"]), F.lit(UNKNOWN_LEVEL)) == F.col(f"__pooled{i}"), "left")
        return dataset

    def encoded_exprs(self, dataset: DataFrame) -> list[Column]:
        """Array-valued expressions whose concatenation is the encoded input.

        Every input column is referenced once: one-hot outputs come from a
        ``transform`` over the level array, so the optimizer never copies a
        column's expression once per level. The frame has the columns of ``mark_pooled``.
        """
        s = self._state()
        types = {f.name: f.dataType for f in dataset.schema.fields}
        parts: list[Column] = []
        numeric = []
        for name, fill in s["numeric"]:
            value = _q(name).cast("double")
            if is_float(types[name]):
                value = nan_to_null(value)
            numeric.append(F.coalesce(value, F.lit(float(fill) if fill is not None else 0.0)))
        if numeric:
            parts.append(F.array(*numeric))
        binary = []
        for b in s["binary"]:
            value = F.coalesce(_q(b["name"]), F.lit(b["fill"]).cast("string"))
            levels = F.array(*[F.lit(lv) for lv in b["levels"]]) if b["levels"] else F.array().cast("array<string>")
            binary.append((F.coalesce(F.array_position(levels, value), F.lit(0)) - 1).cast("double"))
        if binary:
            parts.append(F.array(*binary))
        for i, c in enumerate(s["categorical"]):
            value = F.coalesce(_q(c["name"]), F.lit(UNKNOWN_LEVEL))
            kept = F.array(*[F.lit(lv) for lv in c["kept"]]) if c["kept"] else F.array().cast("array<string>")
            parts.append(bind(value, lambda v, kept=kept: F.transform(kept, lambda lv: (v == lv).cast("double"))))
            if c["pooled"]:
                parts.append(F.array(F.col(f"__pooled{i}").isNotNull().cast("double")))
        return parts

    def _transform(self, dataset: DataFrame) -> DataFrame:
        aligned = self.mark_pooled(self.realign(dataset))
        fitted = {name for name, _ in self.input_columns}
        passthrough = [c for c in dataset.columns if c not in fitted]
        output = self._state()["output"]
        parts = self.encoded_exprs(aligned)
        encoded = F.concat(*parts) if parts else F.array().cast("array<double>")
        return aligned.select(*[_q(c) for c in passthrough], encoded.alias(output))


def preprocessing_stages(missing_threshold: float = 0.6, median_accuracy: int = 0) -> list:
    """The three stages in order: sentinel, missingness dropper, encoder."""
    return [SentinelReplacer(), MissingnessDropper(threshold=missing_threshold), FeatureEncoder(medianAccuracy=median_accuracy)]
