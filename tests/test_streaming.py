"""Streams drained with availableNow equal their batch answers; restarts
do not double count.  Inputs are split into several files so that the
streams run several micro-batches."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from claimforge.plans import jobs
from claimforge.streaming import intake, security
from tests.tables import NOON, table


@pytest.fixture(scope="module")
def split_base(tmp_path_factory, sf001):
    base = tmp_path_factory.mktemp("split")
    for name in ["claim_events", "performance_metrics", "claims"]:
        table = pq.read_table(f"{sf001}/{name}.parquet")
        os.makedirs(base / f"{name}.parquet")
        n = table.num_rows
        for i in range(3):
            # contiguous slices keep the stored (arrival) order across files
            part = table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3)
            pq.write_table(part, base / f"{name}.parquet" / f"part-{i}.parquet")
    for name in ["claim_lines", "rvu_data", "facilities"]:
        os.symlink(f"{sf001}/{name}.parquet", base / f"{name}.parquet")
    return str(base)


def _same(a, b, keys):
    pa = a.toPandas().sort_values(keys).reset_index(drop=True)
    pb = b.toPandas()[list(pa.columns)].sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(pa, pb, check_dtype=False)


def test_claim_intake_equals_claims_job(spark, split_base, tmp_path):
    got = intake.stream_claim_intake(spark, split_base, out_dir=str(tmp_path / "i"), max_files=1)
    want = jobs.process_claims(spark, split_base, write=False)
    _same(got, want, ["id"])
    assert got.count() == got.select("id").distinct().count()


def test_claim_intake_replay_does_not_duplicate_failures(spark, split_base, tmp_path):
    out = str(tmp_path / "ir")
    first = intake.stream_claim_intake(spark, split_base, out_dir=out, max_files=1)
    failed_once = spark.read.parquet(f"{out}/output/sinks/failed_claims").count()
    again = intake.stream_claim_intake(spark, split_base, out_dir=out, max_files=1)
    assert again.count() == first.count()
    assert spark.read.parquet(f"{out}/output/sinks/failed_claims").count() == failed_once
    assert failed_once == first.filter("outcome = 'failed'").count()


def test_stream_lockout_equals_batch(spark, sf001, tmp_path_factory, tmp_path):
    from claimforge.plans import audit
    base = tmp_path_factory.mktemp("audit_split")
    table = pq.read_table(f"{sf001}/audit_logs.parquet").sort_by([("created_at", "ascending"), ("id", "ascending")])
    os.makedirs(base / "audit_logs.parquet")
    n = table.num_rows
    for i in range(3):
        pq.write_table(table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), base / "audit_logs.parquet" / f"p{i}.parquet")
    got = security.stream_login_lockout(spark, str(base), out_dir=str(tmp_path / "lk"), max_files=1)
    want = audit.login_lockout(spark, sf001)
    _same(got, want, ["user_id", "locked_at"])


def newest_first(spark, base, name, days):
    """A table of one file per day, the newest written first."""
    for rows in days:
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")
    return str(base)


def test_a_backlog_of_logins_locks_out_whatever_the_order_of_its_files(spark, tmp_path):
    days = [[{"id": 10 * day + i, "user_id": user, "action_type": "LOGIN_FAILED", "created_at": NOON + dt.timedelta(days=-day, minutes=i)}
             for i in range(7)] for day, user in enumerate("abca")]
    got = security.stream_login_lockout(spark, newest_first(spark, tmp_path, "audit_logs", days), out_dir=str(tmp_path / "out")).collect()
    at = dt.timedelta(minutes=4)
    assert sorted((r["user_id"], r["locked_at"], r["attempts"]) for r in got) == [
        ("a", NOON - dt.timedelta(days=3) + at, 5), ("a", NOON + at, 5), ("b", NOON - dt.timedelta(days=1) + at, 5), ("c", NOON - dt.timedelta(days=2) + at, 5)]


def test_claims_that_wait_in_many_files_are_one_batch(spark, tmp_path):
    newest_first(spark, tmp_path, "claims", [[{"id": i, "claim_id": f"C{i}"}] for i in range(4)])
    newest_first(spark, tmp_path, "claim_lines", [[{"claim_id": i} for i in range(4)]])
    newest_first(spark, tmp_path, "rvu_data", [[{}]])
    assert intake.stream_claim_intake(spark, str(tmp_path), out_dir=str(tmp_path / "out")).count() == 4
    assert len(os.listdir(tmp_path / "out/output/outcomes")) == 1
