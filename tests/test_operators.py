"""Operator laws and brute-force comparisons on small built rows."""

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from claimforge.operators.dedup import latest_lines, latest_per_key
from claimforge.operators.pricing import modifier_factor, payer_conversion_factor
from claimforge.operators.scoring import line_rollup
from claimforge.operators.timeline import previous_value, row_blocks, running_max, time_frames, trailing_count, with_time

D = decimal.Decimal
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def test_latest_lines_picks_newest_then_larger_charge(spark):
    rows = [(1, 1, "99213", D("10.00"), T0), (1, 1, "99214", D("12.00"), T0 + dt.timedelta(minutes=1)),
            (1, 2, "A", D("5.00"), T0), (1, 2, "B", D("7.00"), T0), (1, 2, "B", D("7.00"), T0),
            (2, 1, None, None, T0), (2, 1, "C", D("1.00"), T0)]
    df = spark.createDataFrame(rows, "claim_id long, line_number int, procedure_code string, "
                                     "charge_amount decimal(10,2), updated_at timestamp_ntz")
    got = {(r.claim_id, r.line_number): (r.procedure_code, r.charge_amount) for r in latest_lines(df).collect()}
    assert got == {(1, 1): ("99214", D("12.00")), (1, 2): ("B", D("7.00")), (2, 1): ("C", D("1.00"))}


def test_latest_per_key_is_order_independent(spark):
    random.seed(7)
    rows = [(random.randint(0, 20), random.randint(0, 5), random.choice(["a", "b", None])) for _ in range(300)]
    a = spark.createDataFrame(rows, "k int, o int, v string")
    b = spark.createDataFrame(list(reversed(rows)), "k int, o int, v string").repartition(7)
    x = sorted(tuple(r) for r in latest_per_key(a, ["k"], ["o"]).collect())
    y = sorted(tuple(r) for r in latest_per_key(b, ["k"], ["o"]).collect())
    assert x == y


def test_modifier_factor_products(spark):
    df = spark.createDataFrame([(["26"],), (["50", "51"],), ([],), (None,), (["XX", "22"],), (["53", "22"],),
                                (["80", "81"],)], "m array<string>")
    got = [r[0] for r in df.select(modifier_factor("m")).collect()]
    assert got == [D("0.26"), D("0.75"), D("1"), D("1"), D("1.25"), D("0"), D("0.0256")]


def test_payer_conversion_factor(spark):
    df = spark.createDataFrame([(" medicare ",), ("MEDICARE_ADVANTAGE",), ("medicaid",), ("HMO",), (None,)], "t string")
    got = [r[0] for r in df.select(payer_conversion_factor("t")).collect()]
    assert got == [D("36.040"), D("36.040"), D("30.634"), D("39.644"), D("39.644")]


def _events(spark, n=400, users=3, hot_share=0.6, seed=3):
    random.seed(seed)
    rows = []
    for i in range(n):
        u = "hot" if random.random() < hot_share else f"u{random.randint(1, users)}"
        t = T0 + dt.timedelta(seconds=random.randint(0, 3 * 3600))
        rows.append((i, u, t))
    return rows, spark.createDataFrame(rows, "_rid long, user_id string, created_at timestamp_ntz")


def test_trailing_count_matches_brute_force(spark):
    rows, df = _events(spark)
    span = 60 * 1_000_000
    got = {r["_rid"]: r["n"] for r in trailing_count(with_time(df, "created_at", span), ["user_id"], span, span, "n").collect()}
    for rid, u, t in rows:
        want = sum(1 for _, u2, t2 in rows if u2 == u and t - dt.timedelta(seconds=60) < t2 <= t)
        assert got[rid] == want


def test_previous_and_running_max_match_brute_force(spark):
    rows, df = _events(spark, n=250)
    x = with_time(df, "created_at", 600 * 1_000_000).withColumn("v", (F.col("_rid") * 37 % 101).cast("long"))
    x = previous_value(x, ["user_id"], "v", "prev")
    x = running_max(x, ["user_id"], "v", "rmax")
    got = {r["_rid"]: (r["prev"], r["rmax"]) for r in x.collect()}
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    for rid, u, t in rows:
        mine = [r for r in order if r[1] == u]
        pos = [r[0] for r in mine].index(rid)
        prev = (mine[pos - 1][0] * 37 % 101) if pos > 0 else None
        rmax = max(r[0] * 37 % 101 for r in mine[:pos + 1])
        assert got[rid] == (prev, rmax)


def test_risk_scores_on_built_claims(spark):
    from claimforge.operators.scoring import risk_scores
    claims = spark.createDataFrame([(1, D("120000.00")), (2, D("10.00")), (3, D("60000.00"))], "id long, total_charges decimal(12,2)")
    rows = [(1, i, f"{10021 + i:05d}", D("1.00"), T0) for i in range(25)]            # 25 surgical lines
    rows += [(2, 1, "99283", D("1.00"), T0), (2, 2, None, D("1.00"), T0)]          # one emergency, one blank code
    lines = spark.createDataFrame(rows, "claim_id long, line_number int, procedure_code string, "
                                        "charge_amount decimal(10,2), updated_at timestamp_ntz")
    got = {r.id: r for r in risk_scores(claims, lines).collect()}
    assert got[1].financial_risk_score == 0.4 + 0.3 + 0.2
    assert got[1].clinical_complexity_score == 0.5
    assert got[1].procedure_complexity == 1.0
    assert got[2].emergency_procedures == 1 and abs(got[2].procedure_complexity - 0.2) < 1e-12
    assert got[3].financial_risk_score == 0.4 and got[3].procedure_complexity == 0.0


def test_rvu_on_service_date_matches_brute_force(spark, sf001):
    import pandas as pd
    from claimforge.plans import pricing
    got = pricing.effective_rvu_asof(spark, sf001, mode="service_date").toPandas()
    lines = pd.read_parquet(f"{sf001}/claim_lines.parquet")
    lines = lines[lines.service_date.notna()]
    rvu = pd.read_parquet(f"{sf001}/rvu_data.parquet")
    by_code = {k: g for k, g in rvu.groupby("procedure_code")}
    want = []
    for code, day in zip(lines.procedure_code, lines.service_date):
        g = by_code.get(code)
        hit = None
        if g is not None:
            cov = g[(g.effective_date <= day) & (g.end_date.isna() | (day <= g.end_date))]
            if len(cov):
                hit = cov.sort_values(["effective_date", "total_rvu"]).iloc[-1]
        want.append((code, day, None if hit is None else hit.effective_date,
                     None if hit is None else hit.total_rvu))
    key = lambda r: (str(r[0]), str(r[1]), str(r[2]), str(r[3]))
    g = sorted(((r.procedure_code, r.on_date, r.effective_date if pd.notna(r.effective_date) else None,
                 r.total_rvu if r.total_rvu is not None and pd.notna(r.total_rvu) else None)
                for r in got.itertuples()), key=key)
    w = sorted(((c, d, e if e is not None and pd.notna(e) else None, t if t is not None and pd.notna(t) else None)
                for c, d, e, t in want), key=key)
    assert len(g) == len(w)
    assert [key(x) for x in g] == [key(x) for x in w]


def test_weighted_ensemble_renormalises_over_present_scores(spark):
    from claimforge.operators.scoring import weighted_ensemble
    df = spark.createDataFrame([(0.9, 0.5, 1.0), (None, 0.5, 1.0), (None, None, None), (0.2, None, None)],
                               "a double, b double, c double")
    got = weighted_ensemble(df, {"a": 0.4, "b": 0.4, "c": 0.2}, threshold=0.85).collect()
    assert abs(got[0]["ensemble_probability"] - (0.4 * 0.9 + 0.4 * 0.5 + 0.2 * 1.0)) < 1e-12
    assert abs(got[1]["ensemble_probability"] - (0.4 * 0.5 + 0.2 * 1.0) / 0.6) < 1e-12
    assert got[2]["ensemble_probability"] is None and got[2]["should_process_ensemble"] is False
    assert abs(got[3]["ensemble_probability"] - 0.2) < 1e-12 and abs(got[3]["ensemble_confidence"] - 0.6) < 1e-12
    assert [r["models_used"] for r in got] == ["a+b+c", "b+c", "", "a"]


def _moments(spark):
    """Two series, one without a key, with equal times; and their rows in order."""
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["a", None]), T0 + dt.timedelta(seconds=rnd.randint(0, 150)), rnd.choice([None, 1, 2, 5, 9]))
            for i in range(120)]
    df = spark.createDataFrame(rows, "_rid long, k string, at timestamp_ntz, v long").repartition(5)
    return with_time(df, "at", 20_000_000), sorted(rows, key=lambda r: (r[2], r[0]))


def test_row_blocks_hold_whole_frames(spark):
    df, rows = _moments(spark)
    x, w = row_blocks(df, ["k"], before=3, after=2, size=4)
    x = x.select("_rid", "_own", F.collect_list("_rid").over(w.rowsBetween(-3, 2)).alias("frame")).filter("_own")
    want = {}
    for key in ("a", None):
        ids = [r[0] for r in rows if r[1] == key]
        want |= {i: ids[max(0, n - 3):n + 3] for n, i in enumerate(ids)}
    assert {r["_rid"]: r["frame"] for r in x.collect()} == want
    assert x.count() == len(rows)


def test_time_frames_equal_a_plain_replay(spark):
    df, rows = _moments(spark)
    second = 1_000_000
    x = time_frames(df, ["k"], {"short": (F.col("v"), 5 * second), "long": (F.col("v"), 60 * second)},
                    {"before": (F.col("v"), 30 * second)}, bucket_us=20 * second)
    got = {r["_rid"]: (r["short"] or 0, r["long"] or 0, r["before"]) for r in x.collect()}

    def total(row, seconds):
        start = row[2] - dt.timedelta(seconds=seconds)
        return sum(r[3] or 0 for r in rows if r[1] == row[1] and start < r[2] <= row[2])

    def known(row):
        seen = [r[3] for r in rows if r[1] == row[1] and r[3] is not None and r[2] <= row[2] - dt.timedelta(seconds=30)]
        return seen[-1] if seen else None

    assert got == {r[0]: (total(r, 5), total(r, 60), known(r)) for r in rows}


def test_line_rollup_counts_distinct_values_without_copying_lines(spark):
    lines = spark.createDataFrame([(1, "a", "x", 1, 2), (1, "a", None, 1, 2), (1, None, "y", 1, 2), (2, None, None, 1, 2)],
                                  "claim_id long, procedure_code string, rendering_provider_npi string, units int, charge_amount int")
    out = line_rollup(lines)
    assert {r["_rc"]: (r["_n"], r["_uniq"], r["_rend"]) for r in out.collect()} == {1: (3, 2, 2), 2: (1, 1, 0)}
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()
