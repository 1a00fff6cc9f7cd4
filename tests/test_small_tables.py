"""Reports and jobs on tables of a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from claimforge.plans import jobs, metrics, pricing, reports
from claimforge.sources.monthly import read_months
from tests.tables import NOON, write_tables

AS_OF = dt.date(2024, 3, 1)
FEES = [{"work_rvu": 1, "practice_expense_rvu": 2, "malpractice_rvu": 0.5},
        {"procedure_code": "99213", "work_rvu": 9, "end_date": dt.date(2023, 1, 1), "effective_date": dt.date(2019, 1, 1)},
        {"procedure_code": "71046", "work_rvu": 3, "practice_expense_rvu": 0, "malpractice_rvu": 0}]


def test_daily_revenue_and_provider_figures(spark, tmp_path):
    base = write_tables(
        spark, tmp_path, rvu_data=FEES,
        claims=[{"id": 1, "processing_status": "completed", "total_charges": 100}, {"id": 2, "processing_status": "failed", "total_charges": 40},
                {"id": 3, "total_charges": 7, "insurance_type": None, "primary_diagnosis_code": None},
                {"id": 4, "total_charges": 5, "created_at": NOON + dt.timedelta(days=1), "billing_provider_npi": "0"}],
        claim_lines=[{"claim_id": 1}, {"claim_id": 1, "line_number": 2, "procedure_code": "71046"}, {"claim_id": 2}, {"claim_id": 2, "line_number": 2},
                     {"claim_id": 2, "line_number": 3, "procedure_code": "unknown"}, {"claim_id": 3, "procedure_code": None}, {"claim_id": 99}],
        physicians=[{"npi": "1234567893", "taxonomy_code": "T", "specialty": "S"}])
    got = {(r["revenue_date"].day, r["payer"]): tuple(r)[2:] for r in reports.revenue_analytics_daily(spark, base, AS_OF).collect()}
    assert got == {
        (1, "MEDICARE"): (2, D(140), D(100), D(40), D(6), D(6), D("1.5"), 3, 1, 50.0),
        (1, None): (1, D(7), D(0), D(0), D(0), D(0), D(0), 0, 0, 0.0),
        (2, "MEDICARE"): (1, D(5), D(0), D(0), D(0), D(0), D(0), 0, 1, 0.0)}
    provider, = reports.provider_performance_daily(spark, base, AS_OF).collect()
    assert tuple(provider)[1:] == ("1234567893", "T", "S", 3, 33.33, D(147), D("13.5"), 1)


def test_full_price_of_a_line(spark, tmp_path):
    base = write_tables(
        spark, tmp_path, rvu_data=FEES, facilities=[{"facility_id": "F1", "work_gpci": 1.1, "pe_gpci": None, "mp_gpci": 2}],
        claims=[{"id": 1}, {"id": 2, "insurance_type": "medicaid ", "facility_id": "F2"}, {"id": 3, "insurance_type": "OTHER"}],
        claim_lines=[{"claim_id": 1, "units": 2}, {"claim_id": 2, "units": None}, {"claim_id": 3, "procedure_code": "unknown"}])
    got = {r["claim_id"]: tuple(r)[2:] for r in pricing.price_lines_full(spark, base, AS_OF).collect()}
    # work 1 x 1.1 x 2 units, practice 2 x 2 units, malpractice 0.5 x 2 x 2 units
    assert got == {1: (D("2.2"), D(4), D(2), D("8.2"), D("36.04"), D("295.53")),
                   2: (D(1), D(2), D("0.5"), D("3.5"), D("30.634"), D("107.22")),
                   3: (D(0), D(0), D(0), D(0), D("39.644"), D(0))}


def test_line_upserts_keep_the_newest(spark, tmp_path):
    later, out = NOON + dt.timedelta(hours=1), str(tmp_path / "out")
    lines = [{"claim_id": 1}, {"claim_id": 1, "charge_amount": 90, "updated_at": later, "units": None},
             {"claim_id": 1, "line_number": 2, "service_date": None}, {"claim_id": 9}]
    base = write_tables(spark, tmp_path / "a", claims=[{"id": 1}], claim_lines=lines)
    got = sorted(tuple(r)[:6] for r in jobs.upsert_claim_lines(spark, base, out).collect())
    assert got == [(1, 1, "99213", 1, D(90), dt.date(2024, 2, 1)), (1, 2, "99213", 1, D(100), dt.date(2024, 2, 1))]
    # an older copy that arrives later does not win, a newer one does
    newer = [{"claim_id": 1, "charge_amount": 1}, {"claim_id": 1, "line_number": 2, "charge_amount": 2, "updated_at": later}]
    jobs.upsert_claim_lines(spark, write_tables(spark, tmp_path / "b", claims=[{"id": 1}], claim_lines=newer), out)
    assert {r["line_number"]: r["charge_amount"] for r in read_months(spark, f"{out}/claim_lines").collect()} == {1: D(90), 2: D(2)}


def test_trends_and_load_estimates(spark, tmp_path):
    def series(name, values, first):
        return [{"id": first + i, "metric_name": name, "service_name": "w", "metric_value": v, "recorded_at": NOON + dt.timedelta(minutes=i),
                 "received_at": NOON} for i, v in enumerate(values)]

    base = write_tables(spark, tmp_path, performance_metrics=[
        *series("queue_depth", [10 * i for i in range(40)], 0), *series("cpu_percent", [50] * 12, 100), *series("latency_ms", [1, 2], 200)])
    trends = {r["metric_name"]: (r["n"], r["slope"], r["trend"]) for r in metrics.metric_trend_class(spark, base).collect()}
    assert trends == {"queue_depth": (30, 10.0, "growing_fast"), "cpu_percent": (12, 0.0, "stable"), "latency_ms": (2, 1.0, "insufficient_data")}
    loads = {r["queue_depth"]: (r["est_cpu_percent"], r["est_memory_percent"], r["est_throughput"]) for r in metrics.load_estimates(spark, base).collect()}
    assert len(loads) == 40 and loads[0] == (20, 30, 100) and loads[200] == (22, 31, 140)
