"""Continuous claim intake: new pending claims arriving as files are run
through the claims job micro-batch by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.plans.jobs import PROCESS_COLUMNS, run_claims_job
from claimforge.plans.params import as_of_date
from claimforge.sources.tables import Tables
from claimforge.streaming.common import read_sink, read_stream, run_available_now, stream_dirs


def stream_claim_intake(spark: SparkSession, base: str, as_of=None, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Read claims as a stream; each micro-batch's pending claims go through
    the claims job (static lines and fee schedule), upserting its claims and
    lines and appending failures under the batch's own folder.  Progress is
    checkpointed; a replayed batch rewrites the same folder, so no claim is
    processed twice."""
    t = Tables(spark, base)
    d = as_of_date(as_of, t.claims, "created_at")
    out, ck = stream_dirs(spark, "stream_claim_intake", out_dir)
    lines, rvu = t.claim_lines, t.rvu_data
    s = read_stream(spark, base, "claims", max_files).filter(F.col("processing_status") == "pending")

    def each(df: DataFrame, batch_id: int) -> None:
        # one set of target tables for the whole stream; appending sinks are
        # keyed by batch id so a replayed batch overwrites its own output
        res = run_claims_job(spark, df, lines, rvu, d, f"{out}/sinks", batch_id=batch_id,
                             run_key=f"batch{batch_id:09d}")
        res.select(*PROCESS_COLUMNS).write.mode("overwrite").parquet(f"{out}/outcomes/batch={batch_id:09d}")
        res.unpersist()

    run_available_now(s, each, ck, output_mode="append")
    got = read_sink(spark, f"{out}/outcomes")
    if got is None:
        return spark.createDataFrame([], "id bigint, claim_id string, facility_id string, outcome string, "
                                         "failure_category string, expected_reimbursement decimal(12,2), line_count int")
    return got.select(*PROCESS_COLUMNS)
