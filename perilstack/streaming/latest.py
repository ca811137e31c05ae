"""Latest-version tables maintained from a stream of arrivals.

Each micro-batch is cleaned and reduced to its latest row per key, then
written to an append-only log under its batch id.  Rewriting a batch id
replaces the same folder, so a batch replayed after a failure leaves the
log unchanged, and Spark's checkpoint records which source files were
consumed, so a restart neither skips nor repeats input.  The current table
is the latest row per key over the whole log: because "keep the later row"
is associative and commutative, the result does not depend on how the
arrivals were batched or ordered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from perilstack.operators.dedupe import dedupe_latest
from perilstack.sources import storage
from perilstack.sources.feeds import conform, feed_schema
from perilstack.sources.sinks import VersionedTable


def feed_stream(spark: SparkSession, location: str, feed: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a feed's Parquet files below ``location`` (named ``<feed>*.parquet``
    or in a folder ``<feed>.parquet``)."""
    reader = spark.readStream.schema(feed_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = f"{location.rstrip('/')}/{feed}.parquet"
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isDirectory():
        return conform(reader.parquet(folder), feed)
    return conform(reader.option("pathGlobFilter", f"{feed}*.parquet").parquet(location), feed)


def run_to_log(stream: DataFrame, write_batch: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Process every available arrival once, then stop."""
    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_log(spark: SparkSession, log: str, schema) -> DataFrame:
    if not storage.list_children(spark, log):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log)


def latest_table_from_stream(spark: SparkSession, stream: DataFrame,
                             clean: Callable[[DataFrame], DataFrame], key: str,
                             root: str) -> DataFrame:
    """Keep the latest cleaned row of each key from ``stream``.

    ``root`` holds the stream checkpoint, the batch log and the compacted
    table (written as a new version after the stream is drained).
    """
    log = f"{root}/log"
    schema = {}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = dedupe_latest(clean(batch), key)
        schema["s"] = rows.schema
        rows.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id:012d}")

    run_to_log(stream, write_batch, f"{root}/_checkpoint")
    empty_schema = schema.get("s") or clean(
        spark.createDataFrame([], stream.schema)).schema
    everything = read_log(spark, log, empty_schema).select(*empty_schema.fieldNames())
    return VersionedTable(spark, f"{root}/current").write(dedupe_latest(everything, key))

