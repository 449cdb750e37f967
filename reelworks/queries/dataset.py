"""Access to a data directory containing a catalog and the raw inputs of its jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelworks.ml.registry import ModelRegistry
from reelworks.schema import MOVIES
from reelworks.scratch import new_scratch_path
from reelworks.sources.catalog import Catalog, Snapshot
from reelworks.sources.csv_files import CsvArchive, CsvFolder
from reelworks.sources.links import read_stored_links
from reelworks.sources.logs import CALL_LOG, read_log
from reelworks.sources.responses import Responses


class Dataset:
    """The catalog tables plus ``api_responses``, ``csv_records`` and ``user_calls``, each stored as ``<name>.parquet``.

    The data directory is treated as read-only. Writable objects get a new scratch location on every call.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def tables(self) -> Snapshot:
        return Catalog(self.spark, self.data_dir).snapshot()

    @cached_property
    def movies(self) -> DataFrame:
        return self.tables.read(MOVIES)

    @cached_property
    def links(self) -> DataFrame:
        return read_stored_links(self.tables)

    @cached_property
    def responses(self) -> Responses:
        return Responses.read(self.spark, f"{self.data_dir}/api_responses.parquet")

    @cached_property
    def calls(self) -> DataFrame:
        return read_log(self.spark, CALL_LOG, f"{self.data_dir}/user_calls.parquet")

    @cached_property
    def csv_archive(self) -> CsvArchive:
        return CsvArchive.open(self.spark, f"{self.data_dir}/csv_records.parquet")

    def working_catalog(self) -> Catalog:
        return Catalog(self.spark, self.data_dir).branch(
            new_scratch_path(self.spark, "catalog")
        )

    def working_csv_folder(self) -> CsvFolder:
        return self.csv_archive.extract(new_scratch_path(self.spark, "csv"))

    def empty_catalog(self) -> Catalog:
        return Catalog(self.spark, new_scratch_path(self.spark, "catalog"))

    def empty_csv_folder(self) -> CsvFolder:
        return CsvFolder(self.spark, new_scratch_path(self.spark, "csv"))

    def registry(self, model_dir: str | None = None) -> ModelRegistry:
        """Return the model registry at ``model_dir``, or a new, empty registry if no directory is given."""
        return ModelRegistry(
            self.spark, model_dir or new_scratch_path(self.spark, "models")
        )
