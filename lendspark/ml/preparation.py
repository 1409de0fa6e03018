"""Fitted feature preparation: median fill, one-hot levels and standard scaling.

The fitted state is a small table (one row per numeric column and per categorical
level, so its size is the category vocabulary, not the data). Fitting is a few
aggregate passes; applying it is one projection that packs every feature into an
``array<double>`` column, so wide feature sets stay inside whole-stage codegen.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.operators.quantiles import long_values, quantiles_from_histogram, value_histogram

MISSING_LEVEL = "missing"

# The numeric inputs of the published feature set, in feature order.
FULL_NUMERICS = ["loan_amnt", "term_months", "int_rate_pct", "annual_inc_clean", "dti", "emp_years",
                 "delinq_2yrs", "inq_last_6mths", "log_annual_inc"]
# The basic feature set has no log income.
BASIC_NUMERICS = FULL_NUMERICS[:-1]
# The one-hot encoded inputs, in feature order.
CATEGORICALS = ["home_ownership", "purpose", "addr_state"]

STATE_SCHEMA = ("column string, kind string, level string, position int, dropped boolean, "
                "median double, mean double, std double")


@dataclass
class PreparationState:
    """Medians, means and stds per numeric, and kept levels per categorical."""
    numerics: list[str]
    categoricals: list[str]
    median: dict[str, float | None]
    mean: dict[str, float | None]
    std: dict[str, float]
    levels: dict[str, list[str]] = field(default_factory=dict)   # kept levels, in order
    dropped: dict[str, str | None] = field(default_factory=dict)  # first level, dropped

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numerics)
        for c in self.categoricals:
            names += [f"{c}_{lv}" for lv in self.levels.get(c, [])]
        return names

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "PreparationState":
        return cls(**json.loads(text))

    def save(self, path: str, spark: SparkSession) -> None:
        """Write the state as a one-row JSON dataset (readable from any executor)."""
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode(
            "errorifexists").text(path)

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> "PreparationState":
        rows = spark.read.text(path).collect()
        if not rows:
            raise FileNotFoundError(f"no preparation state at {path}")
        return cls.from_json(rows[0][0])


def fill_categories(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL categories become the level 'missing'."""
    return df.fillna(MISSING_LEVEL, subset=columns)


def fit_state_table(df: DataFrame, numerics: list[str], categoricals: list[str]) -> DataFrame:
    """Fit the preparation on ``df`` and return it as a table (see STATE_SCHEMA).

    Medians are exact interpolated medians of non-NULL values; mean and population
    std are taken after filling NULLs with the median (a std of 0 becomes 1).
    """
    long = long_values(df, numerics)
    med = quantiles_from_histogram(value_histogram(long, ["column"], "value"), ["column"], "value", [0.5]).select(
        "column", F.col("value").alias("median"))
    med_wide = med.groupBy().pivot("column", numerics).agg(F.first("median"))
    # One row of medians, joined on a constant key: a broadcast hash join.
    filled = df.select(*numerics, F.lit(0).alias("_g")).join(
        F.broadcast(med_wide.select(*[F.col(f"`{c}`").alias(f"_m_{c}") for c in numerics], F.lit(0).alias("_g"))),
        "_g")
    aggs = []
    for c in numerics:
        x = F.coalesce(F.col(c), F.col(f"_m_{c}"))
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    stats = filled.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__mean").alias("mean"),
                        F.when(F.col(f"{c}__std") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__std")).alias("std"))
               for c in numerics]
    num = stats.select(F.inline(F.array(*entries))).join(med, "column", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in numerics]), F.col("column")).cast("int")
    num_rows = num.select("column", F.lit("numeric").alias("kind"), F.lit(None).cast("string").alias("level"),
                          order.alias("position"), F.lit(False).alias("dropped"), "median", "mean", "std")
    if not categoricals:
        return num_rows
    cats = fill_categories(df.select(*categoricals), categoricals).unpivot(
        [], categoricals, "column", "level").distinct()
    corder = F.array_position(F.array(*[F.lit(c) for c in categoricals]), F.col("column"))
    first = F.row_number().over(Window.partitionBy("column").orderBy("level")) == 1
    lv = cats.withColumn("dropped", first).withColumn("_co", corder)
    # The level table is the category vocabulary; its global order is a small sort.
    pos = F.when(~F.col("dropped"), F.row_number().over(
        Window.partitionBy("dropped").orderBy("_co", "level")) + len(numerics))
    lv_rows = lv.select("column", F.lit("level").alias("kind"), "level", pos.cast("int").alias("position"),
                        "dropped", F.lit(None).cast("double").alias("median"),
                        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std"))
    return num_rows.unionByName(lv_rows)


def state_from_table(table: DataFrame, numerics: list[str], categoricals: list[str]) -> PreparationState:
    """Collect the (vocabulary-sized) state table into a PreparationState."""
    rows = table.collect()
    st = PreparationState(numerics=list(numerics), categoricals=list(categoricals), median={}, mean={}, std={})
    kept: dict[str, list[tuple[int, str]]] = {c: [] for c in categoricals}
    for r in rows:
        if r["kind"] == "numeric":
            st.median[r["column"]] = r["median"]
            st.mean[r["column"]] = r["mean"]
            st.std[r["column"]] = r["std"]
        elif r["dropped"]:
            st.dropped[r["column"]] = r["level"]
        else:
            kept[r["column"]].append((r["position"], r["level"]))
    st.levels = {c: [lv for _, lv in sorted(v)] for c, v in kept.items()}
    return st


def fit_preparation(df: DataFrame, numerics: list[str], categoricals: list[str]) -> PreparationState:
    return state_from_table(fit_state_table(df, numerics, categoricals), numerics, categoricals)


def filled_numeric(state: PreparationState, c: str):
    med = state.median.get(c)
    return F.coalesce(F.col(c), F.lit(med).cast("double")) if med is not None else F.col(c).cast("double")


def feature_array(state: PreparationState):
    """The feature vector: scaled numerics, then 0/1 indicators of the kept levels."""
    parts = []
    for c in state.numerics:
        mean = state.mean.get(c)
        std = state.std.get(c) or 1.0
        x = filled_numeric(state, c)
        parts.append((x - F.lit(mean)) / F.lit(std) if mean is not None else x)
    for c in state.categoricals:
        v = F.coalesce(F.col(c), F.lit(MISSING_LEVEL))
        parts += [(v == F.lit(lv)).cast("double") for lv in state.levels.get(c, [])]
    return F.array(*[p.cast("double") for p in parts])


def apply_preparation(df: DataFrame, state: PreparationState, keep: list[str], out: str = "features") -> DataFrame:
    """``keep`` columns plus the feature array; the state is applied as literals."""
    return df.select(*keep, feature_array(state).alias(out))


def save_feature_names(spark: SparkSession, state: PreparationState, path: str) -> None:
    rows = [(i + 1, n) for i, n in enumerate(state.feature_names)]
    spark.createDataFrame(rows, "position int, name string").coalesce(1).write.mode("errorifexists").parquet(path)
