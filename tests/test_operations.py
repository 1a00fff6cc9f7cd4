"""Exact quantiles, log statistics and data minimisation on small built rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimforge.operators import quantiles
from claimforge.plans import operations, privacy
from tests.tables import NOON, table, write_tables


@pytest.mark.parametrize("small", [0, 10, 10 ** 6])
def test_quantiles_are_exact_however_large_the_group(spark, monkeypatch, small):
    monkeypatch.setattr(quantiles, "SMALL", max(small, 1000) if small else 1000)
    rng = np.random.default_rng(2)
    groups = {"a": rng.exponential(10, 20_000).round(2), "b": np.repeat([1.0, 2.0], [950, 51]), "c": np.array([3.0]), None: rng.normal(size=40)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(3)
    wanted = {"low": 0.0, "half": 0.5, "p95": 0.95, "p99": 0.99, "top": 1.0}
    out = {r["k"]: r for r in quantiles.exact_quantiles(df, ["k"], "v", wanted).collect()}
    for k, values in groups.items():
        assert [out[k][n] for n in wanted] == pytest.approx([np.quantile(values, q) for q in wanted.values()])
    assert len(out) == 5 and out["d"]["half"] is None
    ranked = quantiles.exact_quantiles(df.filter("k = 'a'"), [], "v", {"p95": 0.95}, quantiles.nearest).collect()
    assert [r["p95"] for r in ranked] == [np.sort(groups["a"])[19_000]]
    assert quantiles.exact_quantiles(df.limit(0), [], "v", wanted).count() == 0


def test_log_statistics(spark, tmp_path):
    def row(i, context, session="s", day=0):
        return {"id": i, "additional_context": context, "session_id": session, "created_at": NOON + dt.timedelta(day)}

    rows = [row(1, '{"endpoint": "/a", "status": 500}'), row(1, '{"endpoint": "/a", "status": 500}'), row(2, '{"endpoint": "/b", "status": 404}', "t"),
            row(3, '{"status": 404}', None), row(4, '{"endpoint": "/b", "status": 404}'), row(5, "no json"), row(6, '{"status": "bad"}'), row(7, None, None, 1)]
    out = {r["day"].day: r for r in operations.log_statistics_daily(spark, write_tables(spark, tmp_path, audit_logs=rows)).collect()}
    assert tuple(out[1])[1:5] == (6, 1, 3, 2) and tuple(out[2])[1:] == (1, 0, 0, 0, [])
    assert [tuple(t) for t in out[1]["top_errors"]] == [("/b", 404, 2), ("/a", 500, 1), (None, 404, 1)]


def test_minimisation_report_finds_a_new_patient_column(spark):
    claims = table(spark, "claims", [{"id": 1, "patient_ssn": " "}, {"id": 2, "patient_ssn": "1"}]).withColumn("Patient_Shoe_Size", F.lit(42))
    reads = table(spark, "audit_logs", [
        {"id": 1, "user_id": "u", "accessed_phi": True, "phi_fields_accessed": ["patient_ssn", "patient_ssn", "other"], "created_at": NOON},
        {"id": 2, "user_id": "u", "accessed_phi": True, "phi_fields_accessed": ["patient_ssn"], "created_at": NOON + dt.timedelta(1)},
        {"id": 3, "user_id": "v", "accessed_phi": False, "phi_fields_accessed": ["patient_ssn"], "created_at": NOON}])
    out = {r["column_name"]: tuple(r)[1:] for r in privacy.minimisation_report(claims, reads).collect()}
    assert out["Patient_Shoe_Size"] == (False, 2, 0, 0, None, True)
    assert out["patient_ssn"] == (True, 1, 2, 1, NOON + dt.timedelta(1), False)
    assert out["patient_middle_name"] == (False, 0, 0, 0, None, False) and "medical_record_number" in out and "insurance_type" not in out
