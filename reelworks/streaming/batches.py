"""Exactly-once commits of streaming micro-batches to a catalog."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelworks.scratch import new_scratch_path
from reelworks.session import (
    ROCKSDB_STATE_SETTINGS,
    override_settings,
    get_unset_settings,
)
from reelworks.sources.catalog import Catalog, Transaction

# Split batches that arrive as a few large files to increase downstream parallelism.
_ROWS_PER_FILE = 50_000


def commit_batches(
    stream_df: DataFrame,
    catalog: Catalog,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch inside a transaction.

    If ``every`` gives a trigger interval, such as '10 minutes', the query runs until stopped. Otherwise it processes
    all available data and terminates. The checkpoint is stored in the catalog under ``job_name``, so restarting the
    job resumes it. Each commit records its batch id, which is used to detect and skip batches replayed after a restart.
    Small appended directories are compacted as they accumulate, and state is kept in RocksDB unless the session
    configures another state store.
    """
    spark = catalog.spark
    checkpoint_dir = catalog.root.child(f"checkpoints/{job_name}")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so the marker also includes the query id.
        batch_marker = {
            "query": json.loads(checkpoint_dir.read_text("metadata"))["id"],
            "batch": batch_id,
        }
        with catalog.transaction() as txn:
            # Even a replayed batch must be fully computed, or its state would not be saved. Reading it back in the
            # catalog's session restores adaptive query execution, which Spark disables for stateful streams.
            scratch_path = new_scratch_path(spark, "batch")
            batch_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
                scratch_path
            )
            if txn.notes.get(job_name) != batch_marker:
                process_batch(
                    txn, spark.read.schema(batch_df.schema).parquet(scratch_path)
                )
                for table in txn.appended_to.values():
                    txn.merge_small_folders(table)
                txn.notes[job_name] = batch_marker

    writer = stream_df.writeStream.foreachBatch(commit_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with override_settings(
        stream_df.sparkSession,
        get_unset_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS),
    ):
        return writer.option("checkpointLocation", checkpoint_dir.location).start()
