"""Intermediate tables materialized in the cluster's shared folder.

They truncate lineage, survive executor loss and give the optimizer accurate size statistics. The folder is set by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reelworks.session import get_setting_bytes, override_settings
from reelworks.sources.folder import Folder, TemporaryFolder

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}
_application_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = TemporaryFolder(spark, f"file:{tempfile.gettempdir()}")
        folder.remove_on_exit()
        checkpoint_dir = folder.location
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` exits, or otherwise on application exit."""
    return f"{_current_scope.get() or get_application_folder(spark).location}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. DataFrames that read them must not be used afterwards."""
    folder = TemporaryFolder(spark, get_application_folder(spark).location)
    token = _current_scope.set(folder.location)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each query in the block finishes, for steps that write results to storage."""
    return override_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write a DataFrame as Parquet to a location that does not exist yet, and read it back."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage to avoid recomputation in plans that read it more than once."""
    return write_table(df, new_scratch_path(df.sparkSession, "rows"))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join (few rows per key), and hint a join strategy based on its measured size.

    A small lookup is broadcast to avoid shuffling the other side. A large one uses a sort-merge join, and because it is
    now read directly from files, adaptive query execution (AQE) can split the other side's skewed partitions. AQE
    cannot do that against an aggregate that is computed in the same stage as the join.
    """
    lookup_df = materialize(df)
    return lookup_df.hint("broadcast" if fits_broadcast(lookup_df) else "merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of a materialized DataFrame's input folders is within the broadcast threshold."""
    spark = df.sparkSession
    folders = {posixpath.dirname(unquote(file)) for file in df.inputFiles()}
    threshold_bytes = get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    return (
        sum(Folder(spark, folder).size_in_bytes() for folder in folders)
        <= threshold_bytes
    )


def get_application_folder(spark: SparkSession) -> Folder:
    """Return this application's subfolder of the shared folder. It is deleted on application exit."""
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            folder = TemporaryFolder(spark, get_shared_folder(spark))
            folder.remove_on_exit()
            _application_folders[app_id] = folder.location
        return Folder(spark, _application_folders[app_id])
