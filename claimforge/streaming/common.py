"""Stream sources and idempotent per-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.operators.dedup import latest_per_key
from claimforge.session import is_file, names_in, run_dir
from claimforge.sources.schemas import SCHEMAS
from claimforge.sources.tables import table_path


# State is kept in RocksDB on the executors' disks, with bounded memory, so that it
# may outgrow their heap and a batch costs what it changes.
_STORE = "spark.sql.streaming.stateStore"
STATE_STORE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of a table in arrival (file) order with its declared
    schema.  A micro-batch takes all files that have arrived, or ``max_files``: each
    batch has a fixed cost, and what follows in later ones can come too late for the
    watermark.  A table stored as a single file is addressed through a one-file glob
    so that the file source can track it."""
    path = table_path(base, name)
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if is_file(path):
        parent, leaf = path.rsplit("/", 1)
        return r.option("basePath", parent).parquet(f"{parent}/{leaf[:-1]}[{leaf[-1]}]")
    return r.parquet(path)


def event_time(c: str):
    """Watermarks need a zone-aware timestamp; zone-less values are read as UTC wall clock."""
    return F.to_utc_timestamp(F.col(c).cast("timestamp"), F.current_timezone())


def back_to_ntz(c):
    return F.from_utc_timestamp(c, F.current_timezone()).cast("timestamp_ntz")


class BatchSink:
    """foreachBatch target writing each micro-batch to ``<dir>/batch=<id>``
    (overwrite), so replays of a batch are idempotent."""

    def __init__(self, out_dir: str, transform=None):
        self.out_dir = out_dir
        self.transform = transform

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        if self.transform is not None:
            df = self.transform(df, batch_id)
        df.write.mode("overwrite").parquet(f"{self.out_dir}/batch={batch_id:09d}")


def run_available_now(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update", resumable: bool = True) -> None:
    """Drain ``stream`` into ``sink``.

    After the last data a further batch without any drops the state that has expired.
    A run that is not ``resumable`` leaves it out, as no later run reads its state;
    streams whose rows come out when state expires need that batch."""
    conf = stream.sparkSession.conf
    settings = STATE_STORE if resumable else STATE_STORE | {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    before = {k: conf.get(k, None) for k in settings}
    for k, v in settings.items():
        conf.set(k, v)
    try:  # a stream keeps the settings it starts with
        q = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)
    q.awaitTermination()


def read_sink(spark: SparkSession, out_dir: str) -> DataFrame | None:
    if not any(n.startswith("batch=") for n in names_in(out_dir)):
        return None
    return spark.read.parquet(out_dir)


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str], empty_schema: str) -> DataFrame:
    """Current value per key from an update-mode sink: the row of the
    newest batch that touched the key."""
    df = read_sink(spark, out_dir)
    if df is None:
        return spark.createDataFrame([], empty_schema)
    cols = [c for c in df.columns if c != "batch"]
    return latest_per_key(df, keys, ["batch"]).select(*cols)


def stream_dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or run_dir(spark, job)
    return f"{root}/output", f"{root}/_checkpoint"
