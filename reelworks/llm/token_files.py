"""Store a corpus as compressed token id files with random access to individual documents.

Tasks write the files (see ``seekable``) directly to a location that PyArrow can open on every executor: a mounted
folder, HDFS, S3 or GCS. Each task attempt uses unique file names, and the Parquet ``manifest`` lists only the files of
attempts that Spark commits. Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.llm.arrays import to_binary_array, lengths_to_offsets
from reelworks.llm.batches import map_batches
from reelworks.llm.ordered import with_prefix_sum
from reelworks.llm.seekable import FrameReader, FrameWriter
from reelworks.llm.tokens import Vocabulary
from reelworks.scratch import materialize
from reelworks.sources.folder import Folder

_MANIFEST = "manifest"
_DOCUMENTS_PER_FILE = 1 << 18
_TOKENS_PER_BATCH = 1 << 20
_BUFFER_BYTES = 1 << 18


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a tokenized corpus.

    The read methods return ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids``, a binary
    column of little-endian unsigned 32-bit integers. A corrupt frame fails the job with ``CorruptFile``.
    """

    spark: SparkSession
    location: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        location: str,
        vocabulary: Vocabulary,
        tokens_per_file: int = 1 << 26,
        level: int = 1,
    ) -> TokenFiles:
        """Tokenize the full texts and write them in ascending ``doc_id`` order. Fail if a manifest already exists.

        A null or empty text is encoded as just the end id. Rows with duplicate ids are all written, ordered by text
        hash, and null ids sort last. Other columns are ignored. Documents are never split across files.
        """
        folder = Folder(docs.sparkSession, location)
        if folder.exists(_MANIFEST):
            raise FileExistsError(folder.path(_MANIFEST))
        folder.create()
        output_location = folder.location

        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        rows = docs.select(F.col("doc_id").cast("bigint"), "text")
        written_files = map_batches(
            rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            lambda batches: _write_files(
                batches, output_location, vocabulary, tokens_per_file, level
            ),
            "file string, n_tokens bigint, doc_ids array<bigint>",
        )
        files = materialize(
            written_files.withColumn("position", F.monotonically_increasing_id())
        )
        with_prefix_sum(files, "start", F.col("n_tokens"), ["position"]).drop(
            "position"
        ).write.parquet(folder.path(_MANIFEST))
        return cls(docs.sparkSession, output_location)

    def manifest(self) -> DataFrame:
        """Return one row per ``file``, with its ``n_tokens``, ``doc_ids`` and the ``start`` of its first document."""
        return self.spark.read.parquet(f"{self.location}/{_MANIFEST}")

    def read_all(self) -> DataFrame:
        frames = F.sequence(F.lit(0), F.size("doc_ids") - 1)
        return self._read(
            self.manifest().select("file", "start", frames.alias("frames"))
        )

    def read(self, doc_ids: DataFrame) -> DataFrame:
        """Read the documents whose ``doc_id`` is in ``doc_ids``, skipping all other files and frames."""
        frames = self.manifest().select(
            "file", "start", F.posexplode("doc_ids").alias("frame", "doc_id")
        )
        matched = frames.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        return self._read(
            matched.groupBy("file", "start").agg(
                F.sort_array(F.collect_list("frame")).alias("frames")
            )
        )

    def _read(self, requests: DataFrame) -> DataFrame:
        location = Folder(self.spark, self.location).location
        # Each request row is small but can expand to a whole file, so AQE must not coalesce these partitions by size.
        partitioned = requests.repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), "file"
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(
            partitioned, lambda batches: _read_files(batches, location), schema
        )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _write_files(
    batches: Iterable[pa.RecordBatch],
    location: str,
    vocabulary: Vocabulary,
    tokens_per_file: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    def encode_documents() -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            ids, offsets = vocabulary.encode(batch["text"])
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
            )

    file_system, folder = _resolve_filesystem(location)
    documents = encode_documents()
    for file_index, first_doc in enumerate(documents):
        name = f"tokens-{TaskContext.get().partitionId():06d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
        with file_system.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            writer = FrameWriter(stream, vocabulary.id_type, level)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, ids)
                if (
                    writer.n_tokens >= tokens_per_file
                    or len(writer.doc_ids) == _DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        doc_ids = pa.array([writer.doc_ids], pa.list_(pa.int64()))
        yield pa.record_batch(
            {"file": [name], "n_tokens": [writer.n_tokens], "doc_ids": doc_ids}
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_filesystem(location)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with io.BufferedReader(
            file_system.open_input_file(f"{folder}/{request['file']}"), _BUFFER_BYTES
        ) as stream:
            reader = FrameReader(stream)
            requested_frames = np.array(request["frames"])
            lengths = np.diff(reader.tokens_before)
            split_indices = (
                np.flatnonzero(
                    np.diff(np.cumsum(lengths[requested_frames]) // _TOKENS_PER_BATCH)
                )
                + 1
            )
            for frames in np.split(requested_frames, split_indices):
                ids = np.concatenate(
                    [reader.ids(frame) for frame in frames], dtype="<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            [reader.doc_ids[frame] for frame in frames], pa.int64()
                        ),
                        "start": request["start"] + reader.tokens_before[frames],
                        "n_tokens": lengths[frames],
                        "ids": to_binary_array(
                            ids, lengths_to_offsets(lengths[frames])
                        ),
                    }
                )
