"""Typed ingest of a raw CSV export: tokens, quoting, repeated rows and required columns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from lendspark.plans import loans as L

# A made-up export for the test; field values mimic the real export's quirks.
CSV = '''id,member_id,loan_amnt,term,int_rate,installment,grade,sub_grade,emp_title,issued_at,loan_status,annual_inc,desc
1,10,5000, 36 months,13.56%,170.5,B,B3,  Nurse ,2016-03-01 00:00:00,Fully Paid,52000,"Paid off cards, then ""more"""
1,10,5000, 36 months,13.56%,170.5,B,B3,  Nurse ,2016-03-01 00:00:00,Fully Paid,52000,"Paid off cards, then ""more"""
2,11,12000,n/a,n/a,abc,C,C1,Ingénieur,2017-07-15 12:30:00,Charged Off,NaN,"line one
line two"
3,12,0,60 months,,99.9,A,A1,NONE,2018-01-01 00:00:00,NULL,-1,
'''


def _write(text: str) -> str:
    root = tempfile.mkdtemp(prefix="ingest-")
    path = os.path.join(root, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_ingest_types_tokens_and_copies(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-out-"), "loans")
    got = L.ingest_loan_files(spark, "", out, source_path=_write(CSV), fmt="csv")
    rows = {r.id: r for r in got.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert got.schema["loan_amnt"].dataType.typeName() == "double"
    assert got.schema["issued_at"].dataType.typeName() == "timestamp"
    one, two, three = rows[1], rows[2], rows[3]
    assert one.term == " 36 months" and one.int_rate == "13.56%" and one.emp_title == "  Nurse "
    assert one.desc == 'Paid off cards, then "more"' and one.installment == 170.5
    assert one.issued_at == dt.datetime(2016, 3, 1)
    assert two.term is None and two.int_rate is None and two.installment is None and two.annual_inc is None
    assert two.emp_title == "Ingénieur" and two.desc == "line one\nline two"
    assert three.loan_amnt == 0.0 and three.annual_inc == -1.0 and three.emp_title == "NONE"
    assert three.loan_status is None and three.int_rate is None and three.desc is None
    assert three.dti is None and "dti" in got.columns


def test_csv_ingest_requires_columns(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-out-"), "loans")
    text = "id,loan_status,loan_amnt\n1,Fully Paid,100\n"
    with pytest.raises(ValueError, match="int_rate"):
        L.ingest_loan_files(spark, "", out, source_path=_write(text), fmt="csv")
    assert not os.path.exists(out)
