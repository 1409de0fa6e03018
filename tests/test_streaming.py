"""Streaming jobs: equal to their batch definitions, and unchanged by batching and restarts."""

from __future__ import annotations

import os
import tempfile
from lendspark.plans import status as S
from lendspark.streaming import jobs as J
from tests.compare import assert_rows_match
from tests.conftest import duck_for


def _split_copy(spark, src_dir: str, table: str, parts: int) -> str:
    """A tables folder whose ``table`` is a folder of ``parts`` files, for batch tests."""
    root = tempfile.mkdtemp(prefix="stream-tables-")
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    df.repartition(parts).write.parquet(os.path.join(root, "staging"))
    return root


def _feed(root: str, table: str, files: list[str]):
    target = os.path.join(root, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        os.link(os.path.join(root, "staging", f), os.path.join(target, f))


def test_latest_status_matches_sql(spark, sf001):
    got = J.latest_status_stream(spark, sf001)
    assert_rows_match(got.select("loan_id", "update_id", "loan_status", "event_time", "n_updates"),
                      duck_for(sf001).sql(S.LATEST_STATUS_SQL), key=["loan_id"])


def test_latest_status_survives_restart_and_batching(spark, sf001):
    root = _split_copy(spark, sf001, "status_updates", 4)
    files = sorted(f for f in os.listdir(os.path.join(root, "staging")) if f.endswith(".parquet"))
    out = os.path.join(root, "out")
    _feed(root, "status_updates", files[:2])
    J.latest_status_stream(spark, root, output=out, max_files_per_trigger=1)
    _feed(root, "status_updates", files[2:])
    got = J.latest_status_stream(spark, root, output=out, max_files_per_trigger=1)
    want = J.latest_status_stream(spark, sf001)
    assert sorted(got.collect()) == sorted(want.collect())


def test_decision_monitor_matches_sql(spark, sf001):
    assert_rows_match(J.decision_monitor_stream(spark, sf001), duck_for(sf001).sql(J.DECISION_MONITOR_SQL),
                      key=["policy_id", "day"], rel=1e-9)
