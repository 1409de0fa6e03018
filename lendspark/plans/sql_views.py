"""DuckDB views shared by the reference SQL of the jobs.

Each job's reference SQL states what the job returns over the raw tables, so the
tests can compare the Spark job with an independent engine. These common table
expressions give the distinct loans, their labels and their parsed fields.
"""

# Distinct loans with both labels and the parsed numeric fields.
LOANS_CTE = r"""
loans AS (
  SELECT DISTINCT * FROM loan_records
),
parsed AS (
  SELECT *,
    CASE WHEN contains(loan_status, 'Fully Paid') THEN 0
         WHEN contains(loan_status, 'Charged Off') OR contains(loan_status, 'Default')
           OR contains(loan_status, 'Does not meet the credit policy') THEN 1 END AS target,
    CASE WHEN contains(loan_status, 'Fully Paid') THEN 0
         WHEN contains(loan_status, 'Charged Off') THEN 1 END AS target_strict,
    CAST(NULLIF(regexp_extract(term, '([0-9]+)', 1), '') AS DOUBLE) AS term_months,
    CAST(NULLIF(regexp_extract(emp_length, '([0-9]+)', 1), '') AS DOUBLE) AS emp_years,
    CASE WHEN regexp_matches(regexp_replace(regexp_replace(int_rate, '^\s+|\s+$', '', 'g'), '%+$', ''),
                             '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN CAST(regexp_replace(regexp_replace(int_rate, '^\s+|\s+$', '', 'g'), '%+$', '') AS DOUBLE)
    END AS int_rate_pct,
    CASE WHEN isnan(annual_inc) THEN NULL ELSE annual_inc END AS annual_inc_clean
  FROM loans
),
lab AS (
  SELECT *, CASE WHEN annual_inc_clean IS NULL THEN NULL
                 ELSE ln(1 + CASE WHEN annual_inc_clean < 0 THEN 0 ELSE annual_inc_clean END) END
              AS log_annual_inc
  FROM parsed
),
prof AS (
  SELECT * REPLACE (annual_inc_clean AS annual_inc) FROM lab WHERE target IS NOT NULL
)
"""
