"""Profiling jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from lendspark.plans import loans as L
from lendspark.plans import profiling as P
from tests.compare import assert_rows_match
from tests.conftest import duck_for

CASES = [
    (P.default_rate_by_purpose, P.DEFAULT_RATE_BY_PURPOSE_SQL, None, True),
    (P.label_distribution, P.LABEL_DISTRIBUTION_SQL, ["loan_status"], False),
    (P.table_profile, P.TABLE_PROFILE_SQL, ["column"], False),
    (P.top_category_counts, P.TOP_CATEGORY_COUNTS_SQL, ["column", "value"], False),
    (P.describe_numeric, P.DESCRIBE_NUMERIC_SQL, ["column"], False),
    (P.numeric_quantiles, P.NUMERIC_QUANTILES_SQL, ["column", "target", "p"], False),
    (P.winsorized_income, P.WINSORIZED_INCOME_SQL, ["id"], False),
    (P.capped_histograms, P.CAPPED_HISTOGRAMS_SQL, ["column", "bin"], False),
    (P.target_correlations, P.TARGET_CORRELATIONS_SQL, ["column"], False),
    (P.top_correlated_features, P.TOP_CORRELATED_FEATURES_SQL, ["rank"], False),
    (P.box_stats_by_label, P.BOX_STATS_BY_LABEL_SQL, ["column", "target"], False),
    (P.amount_box_by_purpose, P.AMOUNT_BOX_BY_PURPOSE_SQL, ["purpose"], False),
    (P.purpose_label_crosstab, P.PURPOSE_LABEL_CROSSTAB_SQL, ["purpose"], False),
    (P.default_rate_by_grade, P.DEFAULT_RATE_BY_GRADE_SQL, ["grade", "sub_grade"], False),
    (P.default_rate_by_region, P.DEFAULT_RATE_BY_REGION_SQL, ["region"], False),
    (P.vintage_default_rate, P.VINTAGE_DEFAULT_RATE_SQL, ["issue_year", "issue_quarter", "grade"], False),
    (L.label_loans_broad, L.LABEL_LOANS_BROAD_SQL, ["id"], False),
    (L.label_loans_strict, L.LABEL_LOANS_STRICT_SQL, ["id"], False),
    (L.parse_loan_fields, L.PARSE_LOAN_FIELDS_SQL, ["id"], False),
    (L.invalid_rate_rows, L.INVALID_RATE_ROWS_SQL, ["id"], False),
    (L.sample_first_loans, L.SAMPLE_FIRST_LOANS_SQL, ["id"], False),
    (L.ingest_loan_files, L.INGEST_LOAN_FILES_SQL, ["id"], False),
]


@pytest.mark.parametrize("fn,sql,key,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, ordered, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    assert_rows_match(fn(spark, d), duck_for(d).sql(sql), key=key, ordered=ordered, rel=1e-7, abs_tol=1e-9)
