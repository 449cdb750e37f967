"""Replay an archived log through a streaming job to rebuild its tables or test it on historical data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelworks.schema import Table
from reelworks.scratch import new_scratch_path, scratch_scope
from reelworks.sources.folder import Folder
from reelworks.sources.logs import stream_log


def replay(
    df: DataFrame,
    log_table: Table,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Publish a log's rows, unchanged and in arrival order, as batches of files of roughly equal row count.

    ``start_query`` starts the job on the stream of those files. The job runs until it has caught up after each batch
    and resumes from its checkpoint for the next, so the order does not depend on file modification times.
    """
    spark = df.sparkSession
    bounds = df.approxQuantile(
        log_table.id_column, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index = sum(
        ((F.col(log_table.id_column) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    with scratch_scope(spark):
        staging_dir, landing_dir = (
            Folder(spark, new_scratch_path(spark, label))
            for label in ("staged", "landed")
        )
        df.withColumn("wave", F.format_string("%06d", batch_index)).write.partitionBy(
            "wave"
        ).parquet(staging_dir.location)
        landing_dir.create()
        stream = stream_log(spark, log_table, landing_dir.location)
        partition_names = staging_dir.names()
        if not partition_names:
            start_query(stream).awaitTermination()
        for name in partition_names:
            landing_dir.publish(staging_dir.path(name), name.removeprefix("wave="))
            start_query(stream).awaitTermination()
