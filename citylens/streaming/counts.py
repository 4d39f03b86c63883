"""Streaming load of hourly count files into segments and volume.

Each micro-batch is loaded with the same all-or-nothing loader as a batch load
(:func:`citylens.plans.traffic.counts.load_counts`): segments are found or created
against the current dimension (ids, once given, never change) and the batch's facts
are appended, all published by one commit record that names the micro-batch.  A
replayed micro-batch finds its record and does nothing; one that stopped before its
record left nothing visible.  Stream progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylens.plans.traffic.counts import load_counts, loaded_volume
from citylens.sources.schemas import COUNTS_WIDE
from citylens.sources.sinks import SnapshotStore
from citylens.sources.tables import files_key, stream_path, table_path
from citylens.workspace import join_path, job_folder


def run_counts_stream(spark: SparkSession, source: str, out_root: str) -> SnapshotStore:
    """Load every count file now in the folder ``source``, one committed load per micro-batch."""
    store_root = join_path(out_root, "store")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            load_counts(spark, rows, store_root, load_key=f"micro-batch-{batch_id}")
        finally:
            rows.unpersist()

    query = (
        spark.readStream.schema(COUNTS_WIDE)
        .parquet(source)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", join_path(out_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return SnapshotStore(spark, store_root)


def traffic_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the counts into segments and volume; returns the loaded facts with keys.

    Progress belongs to the table's present files: a stopped run goes on, a changed table starts anew.
    """
    key = files_key(spark, table_path(data_dir, "counts_wide"))
    store = run_counts_stream(spark, stream_path(data_dir, "counts_wide"), join_path(job_folder(spark, "traffic_load_stream"), key))
    return loaded_volume(store)
