"""Job laws: reruns converge, counts reconcile, layouts prune."""

import datetime as dt
import os

from pyspark.sql import functions as F

from claimforge.plans import jobs
from claimforge.sources import writers
from claimforge.sources.monthly import UNDATED, merge_months, month_runs, read_months


def test_upsert_claims_twice_is_once(spark, sf001, tmp_path):
    out = str(tmp_path / "u")
    jobs.upsert_claims(spark, sf001, out_dir=out)
    first = read_months(spark, f"{out}/claims").drop("updated_at")
    jobs.upsert_claims(spark, sf001, out_dir=out)
    second = read_months(spark, f"{out}/claims").drop("updated_at")
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0
    keys = second.select("claim_id", "facility_id").distinct().count()
    assert keys == second.count()


def test_process_claims_reconciles_and_reruns(spark, sf001, tmp_path):
    out = str(tmp_path / "p")
    res = jobs.process_claims(spark, sf001, out_dir=out)
    pending = spark.read.parquet(f"{sf001}/claims.parquet").filter("processing_status = 'pending'").count()
    counts = {r["outcome"]: r["count"] for r in res.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == pending
    prod = read_months(spark, f"{out}/claims")
    done_keys = res.filter("outcome = 'completed'").join(
        spark.read.parquet(f"{sf001}/claims.parquet").select("id", "claim_id", "facility_id"), ["id", "claim_id", "facility_id"]
    ).select("claim_id", "facility_id").distinct().count()
    assert prod.count() == done_keys
    sinks = ["failed_claims", "batch_rollup", "metrics"]
    sizes = [spark.read.parquet(f"{out}/{s}").count() for s in sinks]
    assert sizes == [counts.get("failed", 0), 1, 3]
    jobs.process_claims(spark, sf001, out_dir=out)
    assert [spark.read.parquet(f"{out}/{s}").count() for s in sinks] == sizes
    again = read_months(spark, f"{out}/claims").drop("updated_at", "processed_at")
    assert again.count() == prod.count()
    assert again.exceptAll(prod.drop("updated_at", "processed_at")).count() == 0


def test_process_claims_adds_what_new_pending_claims_bring(spark, sf001, tmp_path):
    base, out = tmp_path / "base", str(tmp_path / "p")
    base.mkdir()
    for name in os.listdir(sf001):
        if name != "claims.parquet":
            (base / name).symlink_to(os.path.join(sf001, name))
    claims = spark.read.parquet(f"{sf001}/claims.parquet")
    newest = claims.agg(F.max("created_at")).first()[0]
    early = (F.col("id") % 2 == 0) | (F.col("processing_status") != "pending") | (F.col("created_at") == newest)
    sinks, failed = ["failed_claims", "batch_rollup", "metrics"], []
    for run, rows in enumerate([claims.filter(early), claims, claims], 1):
        rows.write.mode("overwrite").parquet(str(base / "claims.parquet"))
        result = jobs.process_claims(spark, str(base), out_dir=out)
        failed.append(result.filter("outcome = 'failed'").count())
        runs = min(run, 2)  # the third repeats the second
        assert [spark.read.parquet(f"{out}/{s}").count() for s in sinks] == [failed[-1], runs, 3 * runs]
        result.unpersist()
    assert failed[0] < failed[1]
    totals = {r["failed"] for r in spark.read.parquet(f"{out}/batch_rollup").collect()}
    assert totals == set(failed)


def test_monthly_layout_prunes_partitions(spark, sf001, tmp_path):
    out = str(tmp_path / "m")
    summary = jobs.monthly_partitioned_claims(spark, sf001, out_dir=out)
    assert summary.agg(F.sum("rows")).first()[0] == spark.read.parquet(f"{sf001}/claims.parquet").count()
    one = spark.read.parquet(f"{out}/claims").filter(F.col("year_month") == "2024-03")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-03" in plan
    assert any(n.startswith("year_month=") for n in os.listdir(f"{out}/claims"))


def test_reset_counts_balance(spark, sf001, tmp_path):
    r = jobs.reset_completed_claims(spark, sf001, out_dir=str(tmp_path / "r")).collect()
    assert sum(x["before"] for x in r) == sum(x["after"] for x in r)
    assert {x["processing_status"]: x["after"] for x in r}["completed"] == 0


def test_duplicate_guard_is_idempotent(spark, sf001):
    once = jobs.duplicate_submission_guard(spark, sf001)
    claims = spark.read.parquet(f"{sf001}/claims.parquet")
    twice = jobs.first_per_correlation(claims.join(once.select("id"), "id", "left_semi"))
    assert sorted(r["id"] for r in once.collect()) == sorted(r["id"] for r in twice.collect())


def test_fetch_pending_ranks_and_nests(spark, sf001):
    got = jobs.fetch_pending_claims(spark, sf001, n=25).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 26))
    for r in got:
        nums = [x["line_number"] for x in r["lines"]]
        assert nums == sorted(nums)


def test_retention_rerun_archives_nothing_twice(spark, sf001, tmp_path):
    out = str(tmp_path / "r")
    routed = jobs.retention_archive(spark, sf001, retention_days=100, out_dir=out)
    old = routed.filter("target = 'archive'").count()
    for _ in range(2):
        assert spark.read.parquet(f"{out}/audit_archive").count() == old > 0
        jobs.retention_archive(spark, sf001, retention_days=100, out_dir=out)


def test_retries_add_up_to_the_limit(spark, sf001, tmp_path):
    out = str(tmp_path / "f")
    highest = [jobs.reprocess_failed_claims(spark, sf001, out_dir=out, max_attempts=3).agg(
        F.max("new_reprocess_count")).first()[0] for _ in range(2)]
    assert max(highest) <= 3
    counts = spark.read.parquet(writers.current_version(f"{out}/failures")).agg(F.sum("reprocess_count")).first()[0]
    before = spark.read.parquet(f"{sf001}/failed_claims.parquet").agg(F.sum("reprocess_count")).first()[0]
    assert counts > before


def test_unfinished_batches_have_no_throughput(spark):
    from claimforge.plans.reports import batch_rollup
    # made-up batches: one finished after ten seconds, one still running
    batches = spark.sql("""SELECT * FROM VALUES
        (1L, 'a', timestamp_ntz'2024-01-01 00:00:00', timestamp_ntz'2024-01-01 00:00:10'),
        (2L, 'b', timestamp_ntz'2024-01-01 00:00:00', null) AS t(id, batch_id, started_at, completed_at)""")
    claims = spark.sql("SELECT explode(array(1L, 1L, 2L)) AS batch_id, 'completed' AS processing_status, 5.0 AS total_charges")
    assert {r["batch_pk"]: r["throughput"] for r in batch_rollup(batches, claims).collect()} == {1: 0.2, 2: None}


def test_resent_lines_do_not_fail_the_charge_rule(spark):
    from claimforge.operators.dedup import latest_lines
    from claimforge.operators.rules import line_facts
    # a made-up line and its resent copy
    lines = spark.sql("""SELECT 1L AS claim_id, 1 AS line_number, date'2024-01-01' AS service_date, '99213' AS procedure_code,
        '' AS procedure_description, array('25') AS modifier_codes, 1 AS units, cast(80 AS decimal(10,2)) AS charge_amount,
        '1' AS rendering_provider_npi, '1' AS diagnosis_pointers, explode(array(timestamp_ntz'2024-01-02', timestamp_ntz'2024-01-03')) AS updated_at""")
    assert line_facts(latest_lines(lines)).first()["line_charge_sum"] == 80


def test_a_merge_leaves_other_months_alone(spark, tmp_path):
    table = str(tmp_path / "t")

    def merge(*rows):
        source = spark.createDataFrame(rows, "k string, day date, version int")
        return sorted(merge_months(source, table, ["k"], ["version"], "day"))

    def stored():
        return {r["k"]: (str(r["day"]), r["version"]) for r in read_months(spark, table).collect()}

    jan, feb, mar = dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5)
    assert merge(("a", jan, 1), ("b", feb, 1), ("c", mar, 1), ("d", None, 1)) == ["2024-01", "2024-02", "2024-03", UNDATED]
    first = month_runs(spark, table)
    assert merge(("b", feb, 2), ("e", feb, 1)) == ["2024-02"]
    second = month_runs(spark, table)
    assert {m for m in first if first[m] != second[m]} == {"2024-02"}
    # a key that moves leaves its old month, which then has no rows
    assert merge(("c", jan, 2)) == ["2024-01"]
    assert stored() == {"a": (str(jan), 1), "b": (str(feb), 2), "c": (str(jan), 2), "d": ("None", 1), "e": (str(feb), 1)}
    assert sorted(month_runs(spark, table)) == ["2024-01", "2024-02", UNDATED]
    assert [r["k"] for r in read_months(spark, table, [UNDATED]).collect()] == ["d"]
    # an older version changes nothing, an empty source writes nothing
    merge(("b", mar, 1))
    before = stored()
    assert merge() == [] and stored() == before
