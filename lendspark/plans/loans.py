"""Loan-level jobs: typed ingest, labels, parsed fields, rate validation and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.functions.labels import label_broad, label_strict
from lendspark.functions.parsing import parsed_loan_fields, rate_is_valid, strip_rate
from lendspark.plans.sql_views import LOANS_CTE
from lendspark.session import materialize, work_dir
from lendspark.sources.tables import (LOAN_COLUMNS, LOAN_SCHEMA, distinct_loans, distinct_rows, read_table,
                                      table_path)

# Text values read as missing on ingest (exact, case-sensitive, untrimmed match).
MISSING_TOKENS = ["", "n/a", "N/A", "NA", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
                  "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
# Columns without which the loan table cannot be used.
REQUIRED_LOAN_COLUMNS = ("id", "loan_status", "loan_amnt", "int_rate")


def label_loans(spark: SparkSession, tables_dir: str, rule: str = "broad") -> DataFrame:
    """Every distinct loan with its status and label (NULL when the outcome is unknown)."""
    fn = label_broad if rule == "broad" else label_strict
    loans = distinct_loans(spark, tables_dir, ["loan_status"])
    return loans.select("id", "loan_status", fn("loan_status").alias("target"))


def label_loans_broad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_loans(spark, tables_dir, "broad")


def label_loans_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_loans(spark, tables_dir, "strict")


LABEL_LOANS_BROAD_SQL = f"WITH {LOANS_CTE} SELECT id, loan_status, target FROM lab"
LABEL_LOANS_STRICT_SQL = f"WITH {LOANS_CTE} SELECT id, loan_status, target_strict AS target FROM lab"


def parse_loan_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term and tenure in units, rate in percentage points, clean and log income."""
    loans = distinct_loans(spark, tables_dir, ["term", "emp_length", "int_rate", "annual_inc"])
    p = parsed_loan_fields()
    return loans.select("id", *[p[c].alias(c) for c in
                                ("term_months", "emp_years", "int_rate_pct", "annual_inc_clean",
                                 "log_annual_inc")])


PARSE_LOAN_FIELDS_SQL = f"""
WITH {LOANS_CTE}
SELECT id, term_months, emp_years, int_rate_pct, annual_inc_clean, log_annual_inc FROM lab
"""


def invalid_rate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans whose rate text is present but is not a number once trailing '%' are removed."""
    loans = distinct_loans(spark, tables_dir, ["int_rate"])
    bad = loans.where(F.col("int_rate").isNotNull() & ~rate_is_valid("int_rate"))
    return bad.select("id", "int_rate",
                      F.when(strip_rate("int_rate") == "", F.lit("empty")).otherwise(F.lit("not_a_number"))
                      .alias("reason"))


INVALID_RATE_ROWS_SQL = r"""
WITH loans AS (SELECT DISTINCT id, int_rate FROM loan_records),
s AS (SELECT id, int_rate, regexp_replace(regexp_replace(int_rate, '^\s+|\s+$', '', 'g'), '%+$', '') AS t FROM loans)
SELECT id, int_rate, CASE WHEN t = '' THEN 'empty' ELSE 'not_a_number' END AS reason
FROM s WHERE int_rate IS NOT NULL AND NOT regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$')
"""


def clean_loan_frame(df: DataFrame) -> DataFrame:
    """Missing-value tokens and NaN to NULL, one row per id, columns in the declared schema.

    Text columns (every column of a CSV export) are matched against the tokens before
    conversion, and converted with ``try_cast`` so an unreadable value becomes NULL
    instead of failing the job.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in LOAN_SCHEMA.fields:
        if f.name not in kinds:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(kinds[f.name], T.StringType):
            c = F.when(~c.isin(MISSING_TOKENS), c)
        c = c if kinds[f.name] == f.dataType else c.try_cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    # Rows sharing an id are full copies, so the distinct rows are one per id; a hash
    # aggregate over every column avoids the sort a key-only de-duplication needs.
    return df.select(*out).distinct()


def read_loan_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A raw loan export: Parquet as stored, or a header CSV read with every column as
    text (quoted fields may hold commas, quotes and line breaks)."""
    if fmt == "csv":
        return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .option("inferSchema", False).csv(path))
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported export format: {fmt}")


def ingest_loan_files(spark: SparkSession, tables_dir: str, output: str | None = None,
                      source_table: str = "loan_records", source_path: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Read the raw loan export, clean it, and write a typed, de-duplicated loans table.

    The export is ``source_path`` when given (Parquet or CSV by ``fmt``), else the
    ``source_table`` of ``tables_dir``. Fails, writing nothing, when a required column
    is absent from the export. Returns the written table read back. The output folder
    must not exist yet; a rerun into a fresh folder writes the same rows.
    """
    source = source_path or table_path(tables_dir, source_table)
    raw = read_loan_export(spark, source, fmt)
    missing = [c for c in REQUIRED_LOAN_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"loan export lacks required columns: {missing}")
    if fmt == "parquet":
        declared = T.StructType([f for f in LOAN_SCHEMA.fields if f.name in raw.columns])
        raw = spark.read.schema(declared).parquet(source)
    cleaned = clean_loan_frame(raw)
    target = output or work_dir(spark, "loans")
    cleaned.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


INGEST_LOAN_FILES_SQL = """
WITH missing AS (SELECT unnest(['', 'n/a', 'N/A', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN',
                                '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']))
SELECT DISTINCT id, member_id, CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS loan_amnt,
  CASE WHEN term IN (FROM missing) THEN NULL ELSE term END AS term,
  CASE WHEN int_rate IN (FROM missing) THEN NULL ELSE int_rate END AS int_rate,
  CASE WHEN isnan(installment) THEN NULL ELSE installment END AS installment,
  CASE WHEN grade IN (FROM missing) THEN NULL ELSE grade END AS grade,
  CASE WHEN sub_grade IN (FROM missing) THEN NULL ELSE sub_grade END AS sub_grade,
  CASE WHEN emp_title IN (FROM missing) THEN NULL ELSE emp_title END AS emp_title,
  CASE WHEN emp_length IN (FROM missing) THEN NULL ELSE emp_length END AS emp_length,
  CASE WHEN home_ownership IN (FROM missing) THEN NULL ELSE home_ownership END AS home_ownership,
  CASE WHEN isnan(annual_inc) THEN NULL ELSE annual_inc END AS annual_inc,
  issued_at,
  CASE WHEN loan_status IN (FROM missing) THEN NULL ELSE loan_status END AS loan_status,
  CASE WHEN purpose IN (FROM missing) THEN NULL ELSE purpose END AS purpose,
  CASE WHEN addr_state IN (FROM missing) THEN NULL ELSE addr_state END AS addr_state,
  CASE WHEN isnan(dti) THEN NULL ELSE dti END AS dti,
  CASE WHEN isnan(delinq_2yrs) THEN NULL ELSE delinq_2yrs END AS delinq_2yrs,
  CASE WHEN isnan(inq_last_6mths) THEN NULL ELSE inq_last_6mths END AS inq_last_6mths,
  CASE WHEN "desc" IN (FROM missing) THEN NULL ELSE "desc" END AS "desc"
FROM loan_records
"""


def nth_smallest(keys: DataFrame, key: str, n: int, parts: int = 4096) -> int | None:
    """The ``n``-th smallest of a column of distinct whole numbers, or None if there are fewer.

    Each pass counts the keys in ``parts`` equal ranges and goes on in the range that holds
    the wanted one, so at most ``parts`` counts reach the driver and no task sorts the keys.
    """
    low, high, total = keys.agg(F.min(key), F.max(key), F.count(key)).first()
    if total < n:
        return None
    while low < high:
        width = (high - low) // parts + 1
        ranges = (keys.where(F.col(key).between(low, high))
                  .groupBy(F.expr(f"({key} - {low}L) div {width}L").alias("part")).count())
        for part, count in sorted((r["part"], r["count"]) for r in ranges.collect()):
            if n <= count:
                break
            n -= count
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
    return low


def sample_first_loans(spark: SparkSession, tables_dir: str, n: int = 200_000) -> DataFrame:
    """The ``n`` distinct loans with the smallest id, every field as stored.

    The last id is found on the ids alone, so only the sample's rows are de-duplicated.
    """
    loans = read_table(spark, tables_dir, "loan_records").select(*LOAN_COLUMNS)
    last = nth_smallest(materialize(loans.select("id").distinct()), "id", n)
    return distinct_rows(loans if last is None else loans.where(F.col("id") <= last), "id")


SAMPLE_FIRST_LOANS_SQL = "SELECT * FROM (SELECT DISTINCT * FROM loan_records) ORDER BY id LIMIT 200000"
