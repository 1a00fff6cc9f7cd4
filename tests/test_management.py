"""Management reports on small tables built for the tests, with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from claimforge.plans import management
from claimforge.sources.schemas import SCHEMAS


@pytest.fixture
def store(spark, tmp_path):
    """Writes tables given as lists of dicts; columns that are not named are null."""
    def write(**tables):
        for name, rows in tables.items():
            fields = SCHEMAS[name]
            data = [tuple(row.get(f) for f in fields.names) for row in rows]
            spark.createDataFrame(data, fields).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def day(n, hour=0):
    return dt.datetime(2024, 3, n, hour)


def claim(i, **more):
    return {"id": i, "claim_id": f"C{i}", "facility_id": "F1", "created_at": day(1), "total_charges": Decimal("10.00"),
            "processing_status": "pending"} | more


def test_pages_list_each_claim_once(spark, sf001):
    def page(n, **kw):
        return management.claims_browse(spark, sf001, page=n, page_size=100, sort_by="total_charges", direction="asc",
                                        processing_status="failed", **kw).collect()
    first, rows, n = page(1), [], 1
    while n <= first[0]["total_pages"]:
        rows += page(n)
        assert rows[-1]["has_next"] == (n < first[0]["total_pages"])
        n += 1
    assert page(n) == [] and len({r["id"] for r in rows}) == len(rows) == first[0]["total_items"]
    assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))
    with pytest.raises(ValueError):
        management.claims_browse(spark, sf001, sort_by="patient_ssn")


def test_resubmissions_show_what_changed(spark, store):
    def line(i, n, code, at=1, charge="5.00"):
        return {"claim_id": i, "line_number": n, "procedure_code": code, "charge_amount": Decimal(charge), "updated_at": day(at)}
    base = store(claims=[claim(1, claim_id="A", processing_status="failed"),
                         claim(2, claim_id="A", created_at=day(2, 12), total_charges=Decimal("4.00")),
                         claim(3, claim_id="A", created_at=day(3)), claim(4, claim_id="B")],
                 claim_lines=[line(1, 1, "X"), line(1, 2, "Y"), line(1, 3, None), line(1, None, "Q"), line(1, None, "Q"),
                              line(2, 1, "old"), line(2, 1, "X", at=2), line(2, 3, "Z"), line(2, 4, "W")])
    out = {r["id"]: r for r in management.claim_resubmission_chain(spark, base).collect()}
    assert set(out) == {2, 3}
    assert (out[2]["previous_id"], out[2]["version"], out[2]["hours_since_previous"]) == (1, 2, 36.0)
    assert (out[2]["charge_change"], out[2]["previous_status"], out[2]["status"]) == (Decimal("-6.00"), "failed", "pending")
    assert [out[2][f"lines_{c}"] for c in ("added", "removed", "changed")] == [1, 1, 1]
    assert [out[3][f"lines_{c}"] for c in ("added", "removed", "changed")] == [0, 3, 0]


def test_denial_trend_compares_adjacent_weeks(spark, store):
    base = store(failed_claims=[{"id": i, "failure_category": "c", "failure_reason": reason, "failed_at": day(n),
                                 "charge_amount": Decimal("1.50")} for i, (n, reason) in enumerate(
        [(4, " No  Code"), (5, "no code"), (11, "NO\tCODE "), (25, "no code"), (11, None)])])
    out = {(r["week"].day, r["reason"]): (r["failures"], r["previous_failures"], r["trend"])
           for r in management.denial_reason_trend(spark, base).collect()}
    assert out == {(4, "no code"): (2, None, None), (11, "no code"): (1, 2, "falling"),
                   (25, "no code"): (1, 0, "rising"), (11, None): (1, 0, "rising")}


def test_risk_groups_take_the_first_match(spark, store):
    codes = {"c50": ("cancer", 0.9), "D49": ("cancer", 0.1), "I50.1": ("cardiac", 0.7), "I10": ("cardiac", 0.6),
             "s42": ("trauma", 0.5), "E11.9": ("chronic", 0.7), "Z00": ("other", 0.1), None: ("other", 0.1)}
    base = store(claims=[claim(i, facility_id=str(i), primary_diagnosis_code=c) for i, c in enumerate(codes)])
    out = {int(r["facility_id"]): (r["risk_group"], r["mean_risk_score"])
           for r in management.diagnosis_risk_mix(spark, base).collect()}
    assert [out[i] for i in range(len(codes))] == list(codes.values())


def test_rollup_counts_unknown_facilities_in_the_network_only(spark, store):
    unit = {"organization_id": 7, "organization_name": "Org", "region_id": 1, "region_name": "West"}
    base = store(facilities=[{"facility_id": "F1", "facility_name": "One", "beds": 5, **unit},
                             {"facility_id": "F2", "facility_name": "Two", "beds": None, **unit}],
                 claims=[claim(1, processing_status="completed"), claim(2), claim(3, facility_id="F9"), claim(4, facility_id=None)])
    out = {(r["level"], r["unit_id"]): (r["facilities"], r["beds"], r["claims"], r["success_percent"], r["charge_share"])
           for r in management.organization_rollup(spark, base).collect()}
    assert out == {("facility", "F1"): (1, 5, 2, 50.0, 50.0), ("facility", "F2"): (1, 0, 0, 0.0, 0.0),
                   ("organization", "7"): (2, 5, 2, 50.0, 50.0), ("region", "1"): (2, 5, 2, 50.0, 50.0),
                   ("network", "all"): (2, 5, 4, 25.0, 100.0)}


def test_batches_add_up_to_all_claims(spark, store):
    base = store(batches=[{"id": 1, "batch_id": "b1", "total_claims": 2}, {"id": 2, "batch_id": "b2", "total_claims": 1}],
                 claims=[claim(1, batch_id=1), claim(2, batch_id=1, claim_id="C1", processing_status="failed"),
                         claim(3, batch_id=1, processing_status=None), claim(4, batch_id=9), claim(5)],
                 claim_lines=[{"claim_id": 1, "line_number": 1}, {"claim_id": 1, "line_number": 2}])
    out = {r["batch_pk"]: r[3:9] for r in management.batch_reconciliation(spark, base).collect()}
    assert out == {1: (3, 1, "surplus", 1, 2, 2), 2: (0, -1, "missing", 0, 0, 0), None: (2, None, None, 0, 2, 2)}
