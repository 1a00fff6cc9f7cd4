"""Retries, corrections, audited lookups and alert rules on small built rows."""

import datetime as dt
import decimal

import pytest

from claimforge.plans import alerts, jobs
from claimforge.plans.lookups import audited_lookups
from claimforge.sources import writers
from claimforge.sources.monthly import read_months
from tests.tables import NOON, table, write_tables

CLAIMS = [{"id": 1}, {"id": 2, "claim_id": "C2", "total_charges": 0}, {"id": 3, "claim_id": "C3"}, {"id": 4, "claim_id": "C4", "total_charges": -5}]
LINES = [{"claim_id": i} for i in (1, 2, 3, 4)]


def by_claim(df):
    return {r["claim_pk"]: r for r in df.collect()}


def test_later_runs_see_new_failures_and_leave_completed_claims(spark, tmp_path):
    failures = [{"id": 11, "original_claim_id": 1}, {"id": 12, "original_claim_id": 2}, {"id": 15, "original_claim_id": 1, "failed_at": dt.datetime(2024, 1, 1)}]
    base, out = write_tables(spark, tmp_path / "b", claims=CLAIMS, claim_lines=LINES, rvu_data=[{}], failed_claims=failures), str(tmp_path / "o")
    first = by_claim(jobs.reprocess_failed_claims(spark, base, out_dir=out))
    assert {k: (r["failed_id"], r["outcome"], r["new_reprocess_count"]) for k, r in first.items()} == {1: (11, "completed", 1), 2: (12, "failed", 1)}
    assert first[1]["expected_reimbursement"] == decimal.Decimal("77.74")
    failures.append({"id": 13, "original_claim_id": 3})
    write_tables(spark, base, failed_claims=failures)
    second = by_claim(jobs.reprocess_failed_claims(spark, base, out_dir=out))
    assert {k: (r["failed_id"], r["new_reprocess_count"]) for k, r in second.items()} == {2: (12, 2), 3: (13, 1)}
    failures.append({"id": 14, "original_claim_id": 1})  # the completed claim fails anew
    write_tables(spark, base, failed_claims=failures)
    assert set(by_claim(jobs.reprocess_failed_claims(spark, base, out_dir=out))) == {1, 2}
    kept = {r["id"]: r["reprocess_count"] for r in writers.read_current(spark, f"{out}/failures").collect()}
    assert kept == {11: 1, 12: 3, 13: 1, 14: 1, 15: 0}


def test_corrections_change_only_what_they_name(spark, tmp_path):
    claims = [*CLAIMS, {"id": 5, "claim_id": "C5"}, {"id": 6, "claim_id": "C6", "service_to_date": dt.date(2024, 1, 1)}]
    base = write_tables(spark, tmp_path / "b", claims=claims, claim_lines=[{"claim_id": i} for i in range(1, 7)], rvu_data=[{}],
                        failed_claims=[{"id": 10 + i, "original_claim_id": i} for i in range(1, 7)])
    corrections = spark.createDataFrame([
        (1, "{}"), (2, '{"total_charges": 250.5, "id": 99, "colour": "red"}'), (3, '{"patient_account_number": null}'), (4, "no json"),
        (6, '{"service_to_date": "2024-02-01", "facility_id": "F9"}')], "claim_pk long, correction string")
    out = by_claim(jobs.retry_corrected_claims(spark, base, corrections, out_dir=str(tmp_path / "o")))
    assert {k: (r["corrected_fields"], r["outcome"]) for k, r in out.items()} == {
        1: ([], "completed"), 2: (["total_charges"], "completed"), 3: (["patient_account_number"], "failed"), 4: ([], "failed"),
        5: ([], "completed"), 6: (["facility_id", "service_to_date"], "completed")}
    assert out[2]["total_charges"] == decimal.Decimal("250.50") and out[1]["total_charges"] == 100
    stored = {r["id"]: r for r in read_months(spark, f"{tmp_path}/o/claims").collect()}
    assert set(stored) == {1, 2, 5, 6} and stored[2]["total_charges"] == decimal.Decimal("250.50")
    assert (stored[6]["facility_id"], stored[6]["service_to_date"], stored[6]["patient_last_name"]) == ("F9", dt.date(2024, 2, 1), "Lee")


def test_every_full_answer_leaves_one_audit_row(spark, tmp_path):
    claims = table(spark, "claims", [{"id": 1, "facility_id": "old"}, {"id": 2, "created_at": NOON + dt.timedelta(1)}, {"id": 3, "claim_id": "C3"}])
    asked = [(1, "C1", "u1", "admin", None), (2, "C1", "u2", "auditor", " "), (3, "C1", "u2", "auditor", "yearly audit"),
             (4, "C9", "u1", "admin", "x"), (5, "C3", "u3", "viewer", "x"), (6, None, "u3", None, "x"), (7, "C3", "u1", "claims_manager", "")]
    lookups = spark.createDataFrame([(i, c, u, u, r, j) for i, c, u, r, j in asked], "lookup_id long, claim_number string, "
                                    "user_id string, user_name string, user_role string, business_justification string")
    log = str(tmp_path / "audit")
    for _ in range(2):  # the second run repeats the first
        out = {r["lookup_id"]: r for r in audited_lookups(claims, lookups, log).collect()}
        rows = spark.read.parquet(log).collect()
        assert sorted(r["request_id"] for r in rows) == ["lookup-1", "lookup-3", "lookup-7"] and len({r["id"] for r in rows}) == 3
    assert [out[i]["outcome"] for i in range(1, 8)] == ["full", "masked", "full", "not_found", "masked", "not_found", "full"]
    assert (out[1]["claim_pk"], out[1]["facility_id"], out[1]["patient_last_name"]) == (2, "F1", "Lee")
    assert (out[2]["claim_pk"], out[2]["patient_last_name"], out[4]["claim_pk"]) == (2, None, None)
    third = next(r for r in rows if r["request_id"] == "lookup-3")
    assert (third["user_role"], third["resource_id"], third["business_justification"], third["accessed_phi"]) == ("auditor", "C1", "yearly audit", True)


def test_a_new_rule_needs_only_a_row(spark):
    minutes = [0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9]
    values = [1.0, 9.0, 9.0, 9.0, None, 9.0, 9.0, 1.0, 9.0, 1.0, 9.0]
    points = spark.createDataFrame([("s", "queue", NOON + dt.timedelta(minutes=m), i, v) for i, (m, v) in enumerate(zip(minutes, values))],
                                   "service_name string, metric string, at timestamp_ntz, id long, value double")
    rules = spark.createDataFrame([("busy", "queue", None, ">", 5.0, 2.0, "warning"), ("full", "queue", 10.0, ">", 80.0, 0.0, "critical"),
                                   ("idle", "queue", None, "<", 2.0, 0.0, "info")], alerts.RULE_SCHEMA)
    for bucket_us in (60_000_000, 150_000_000, 10 ** 12):
        found = sorted((r["rule"], (r["started_at"] - NOON).seconds // 60, (r["fired_at"] - NOON).seconds // 60, (r["ended_at"] - NOON).seconds // 60,
                        r["samples"]) for r in alerts.firing_episodes(points, rules, bucket_us).collect())
        assert found == [("busy", 1, 3, 3, 3), ("full", 1, 1, 3, 3), ("full", 5, 5, 6, 2), ("full", 8, 8, 8, 1), ("full", 9, 9, 9, 1),
                         ("idle", 0, 0, 0, 1), ("idle", 7, 7, 7, 1), ("idle", 8, 8, 8, 1)]
    bad = spark.createDataFrame([("odd", "queue", None, "~", 5.0, 2.0, "warning")], alerts.RULE_SCHEMA)
    with pytest.raises(Exception, match="unknown comparison in rule odd"):
        alerts.firing_episodes(points, bad).collect()
