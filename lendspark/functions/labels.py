"""Outcome labels from the loan status text.

Both rules are case-sensitive substring tests on the untrimmed status, and the
first match wins, so a status holding both a paid and a default phrase is paid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status phrases, as they appear in the loan export.
PAID = "Fully Paid"
CHARGED_OFF = "Charged Off"
DEFAULT = "Default"
POLICY = "Does not meet the credit policy"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def label_strict(status) -> Column:
    """0 for a paid loan, 1 for a charged-off loan, NULL for anything else."""
    s = _c(status)
    return (F.when(s.contains(PAID), F.lit(0))
            .when(s.contains(CHARGED_OFF), F.lit(1))
            .cast("int"))


def label_broad(status) -> Column:
    """As ``label_strict``, but a default or a policy-exception status is also 1."""
    s = _c(status)
    return (F.when(s.contains(PAID), F.lit(0))
            .when(s.contains(CHARGED_OFF) | s.contains(DEFAULT) | s.contains(POLICY), F.lit(1))
            .cast("int"))


LABEL_RULES = {"broad": label_broad, "strict": label_strict}
