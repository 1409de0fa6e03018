"""Building blocks shared by the jobs: labelled and parsed loan views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.labels import LABEL_RULES
from lendspark.functions.parsing import parsed_loan_fields, nan_to_null
from lendspark.sources.tables import distinct_loans

# The numeric loan fields that are profiled, after parsing.
PROFILE_NUMERICS = ["loan_amnt", "int_rate_pct", "installment", "annual_inc", "dti",
                    "delinq_2yrs", "inq_last_6mths", "term_months", "emp_years"]
# The categorical loan fields that are profiled.
PROFILE_CATEGORIES = ["grade", "sub_grade", "term", "emp_length", "home_ownership",
                      "purpose", "addr_state"]
# The raw fields each parsed field is read from.
_RAW_FOR = {"term_months": "term", "emp_years": "emp_length", "int_rate_pct": "int_rate",
            "annual_inc_clean": "annual_inc", "log_annual_inc": "annual_inc"}


def loans_with_target(spark: SparkSession, tables_dir: str, columns: list[str],
                      rule: str = "broad", labelled_only: bool = True) -> DataFrame:
    """Distinct loans with ``target`` by the given status rule.

    ``columns`` may name raw fields or parsed ones (see ``parsed_loan_fields``);
    raw ``annual_inc`` and the other doubles have NaN turned into NULL.
    """
    parsed = parsed_loan_fields()
    raw = ["loan_status"]
    for c in columns:
        src = _RAW_FOR.get(c, c)
        if src not in raw:
            raw.append(src)
    df = distinct_loans(spark, tables_dir, raw)
    df = df.withColumn("target", LABEL_RULES[rule]("loan_status"))
    if labelled_only:
        df = df.where(F.col("target").isNotNull())
    out = [F.col("id"), F.col("target")]
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    for c in columns:
        if c in parsed:
            out.append(parsed[c].alias(c))
        elif c in doubles:
            out.append(nan_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
