"""Expected charge-offs of the loans on the books, from monthly roll rates of their balances."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions.calendar import utc_date
from lendspark.session import materialize, work_dir
from lendspark.sources.tables import read_table

#: Thirty days each; the last stage counts as lost.
LOST = 5
MONTHS_AHEAD = 12
CLOSED = "closed"


def monthly_states(statements: DataFrame) -> DataFrame:
    """``month``, ``stage`` and ``balance`` of each loan by its latest statement of the month.

    The stage is the number of 30-day steps past due, rounded up, from 0 to ``LOST``; it is
    NULL where it or the balance is unknown or nothing is owed. A loan's few statements are
    dealt by loan once, which serves the months and the moves between them.
    """
    stage = F.least(F.greatest(F.ceil(F.col("last.days_past_due") / 30), F.lit(0)), F.lit(LOST)).cast("int")
    known = F.col("last.days_past_due").isNotNull() & (F.col("last.balance") > 0) & ~F.isnan("last.balance")
    return (statements.select("loan_id", "statement_at", "balance", "days_past_due").repartition("loan_id")
            .groupBy("loan_id", F.trunc(utc_date("statement_at"), "month").alias("month"))
            .agg(F.max(F.struct("statement_at", "balance", "days_past_due")).alias("last"))
            .select("loan_id", "month", F.when(known, stage).alias("stage"), F.col("last.balance").alias("balance")))


def roll_rates(states: DataFrame) -> DataFrame:
    """Share of the balances leaving each ``stage`` that moved to ``next_stage`` a month later.

    ``states`` has the next statement of each loan in ``next_month`` and ``next``. A loan
    without a statement in the next month has closed. Moves from or to an unknown stage
    don't count.
    """
    follows = F.col("next_month") == F.add_months("month", 1)
    to = F.when(follows, F.col("next").cast("string")).otherwise(F.lit(CLOSED))
    moved = (states.where(F.col("stage") < LOST).withColumn("next_stage", to)
             .where("next_stage IS NOT NULL").groupBy("stage", "next_stage").agg(F.sum("balance").alias("moved")))
    # The window runs over one row for each pair of stages.
    return moved.select("stage", "next_stage", (F.col("moved") / F.sum("moved").over(Window.partitionBy("stage"))).alias("rate"))


def loss_shares(rates: list[tuple[int, str, float]], months: int) -> list[float]:
    """Share of a balance in each stage that is lost within ``months``, by following the rates."""
    shares = [0.0] * LOST + [1.0]
    for _ in range(months):
        following = [0.0] * LOST + [1.0]
        for stage, to, rate in rates:
            following[stage] += rate * (0.0 if to == CLOSED else shares[int(to)])
        shares = following
    return shares


def charge_off_forecast(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Expected loss within a year of each loan that is open, and not lost, in the last month.

    The roll rates behind it are written to ``roll_rates`` under ``output``.
    """
    after = Window.partitionBy("loan_id").orderBy("month")
    states = materialize(monthly_states(read_table(spark, tables_dir, "loan_statements")).withColumns(
        {"next_month": F.lead("month").over(after), "next": F.lead("stage").over(after)}))
    last = F.lit(states.agg(F.max("month")).first()[0])
    path = os.path.join(output or work_dir(spark, "charge_off_forecast"), "roll_rates")
    roll_rates(states.where(F.col("month") < last)).coalesce(1).write.parquet(path)
    # At most one rate for each pair of stages.
    rates = [tuple(r) for r in spark.read.parquet(path).select("stage", "next_stage", "rate").collect()]
    share = F.array(*map(F.lit, loss_shares(rates, MONTHS_AHEAD)))
    return (states.where((F.col("month") == last) & (F.col("stage") < LOST))
            .select("loan_id", "stage", "balance", (F.col("balance") * share[F.col("stage")]).alias("expected_loss")))


_SHARES = ",\n".join(
    f"l{n} AS (SELECT r.s, sum(r.rate * coalesce(p.v, 0)) AS v FROM rates r LEFT JOIN l{n - 1} p ON p.s = r.t GROUP BY r.s "
    f"UNION ALL SELECT {LOST}, 1)" for n in range(1, MONTHS_AHEAD + 1))

CHARGE_OFF_FORECAST_SQL = f"""
WITH u AS (SELECT DISTINCT loan_id, statement_at, balance, days_past_due FROM loan_statements),
m AS (SELECT *, CAST(date_trunc('month', statement_at) AS DATE) AS month FROM u
      QUALIFY row_number() OVER (PARTITION BY loan_id, date_trunc('month', statement_at) ORDER BY statement_at DESC) = 1),
st AS (SELECT loan_id, month, balance,
              CASE WHEN balance > 0 AND NOT isnan(balance) AND days_past_due IS NOT NULL
                   THEN CAST(greatest(least(ceil(days_past_due / 30), {LOST}), 0) AS INT) END AS s FROM m),
mv AS (SELECT a.s, CASE WHEN b.loan_id IS NULL THEN -1 ELSE b.s END AS t, a.balance
       FROM st a LEFT JOIN st b ON a.loan_id = b.loan_id AND b.month = a.month + INTERVAL 1 MONTH
       WHERE a.s < {LOST} AND a.month < (SELECT max(month) FROM st)),
rates AS (SELECT s, t, sum(balance) / sum(sum(balance)) OVER (PARTITION BY s) AS rate FROM mv WHERE t IS NOT NULL GROUP BY s, t),
l0 AS (SELECT {LOST} AS s, 1 AS v),
{_SHARES}
SELECT loan_id, st.s AS stage, balance, balance * coalesce(v, 0) AS expected_loss
FROM st LEFT JOIN l{MONTHS_AHEAD} p ON p.s = st.s WHERE st.s < {LOST} AND month = (SELECT max(month) FROM st)
"""
