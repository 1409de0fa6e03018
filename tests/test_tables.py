"""Choosing columns of a table by name and by type."""

from __future__ import annotations

import pytest

from lendspark.sources.tables import select_by_type, select_present


def test_columns_by_name_and_type(spark):
    df = spark.createDataFrame([(1, 2.0, "a", True, 0)], "id long, amount double, purpose string, late boolean, target int")
    assert select_present(df, ["purpose", "missing", "id"]).columns == ["purpose", "id"]
    with pytest.raises(ValueError, match="grade"):
        select_present(df, ["id"], required=("id", "grade"))
    assert select_by_type(df, "numeric") == ["id", "amount"]
    assert select_by_type(df, "string") == ["purpose"]
