"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.scratch import get_application_folder

_CHUNK_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_LIBRARY_ARCHIVE = "reelworks-library.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    folder = get_application_folder(spark)
    if folder.exists(_LIBRARY_ARCHIVE):
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder.write_bytes(_LIBRARY_ARCHIVE, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path(_LIBRARY_ARCHIVE))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any extra columns. ``func`` gets about 1 MB of whole texts per call."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in get_chunk_slices(columns[0])
            ]
        )

    prepare_workers(spark)
    return F.arrow_udf(apply, return_type)


def get_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES, min_text_bytes: int = 1
) -> list[slice]:
    """Return consecutive row slices of about ``chunk_bytes``, counting each text as at least ``min_text_bytes``."""
    lengths = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), min_text_bytes
    )
    split_indices = np.flatnonzero(np.diff(np.cumsum(lengths) // chunk_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key``, splitting at the first key boundary after every ``min_rows`` rows."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > min_rows:
            keys = pending[key].to_numpy()
            end = int(np.searchsorted(keys, keys[min_rows - 1], side="right"))
            if end == len(pending):
                break
            yield pending[:end]
            pending = pending[end:]
    if pending:
        yield pending
