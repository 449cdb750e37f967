"""Spark jobs that build, refresh, query and train models on a movie catalogue."""

from reelworks.session import build_session
from reelworks.sources.catalog import Catalog
from reelworks.sources.csv_files import CsvArchive, CsvFiles, CsvFolder
from reelworks.sources.responses import Responses

__all__ = [
    "Catalog",
    "CsvArchive",
    "CsvFiles",
    "CsvFolder",
    "Responses",
    "build_session",
]
