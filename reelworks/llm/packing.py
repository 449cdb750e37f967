"""Pack documents into sequences of bounded length using hierarchical best-fit bin packing.

Random groups of chunks are packed in parallel with best-fit decreasing. Nearly full bins are final. Underfull bins
become the items of the next round, which merges sibling groups, as in a tree reduction. The rounds operate on lengths
only; the remaining chunk columns are joined back at the end.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from reelworks.llm.batches import map_batches, prepare_workers
from reelworks.llm.columns import unwrap_rows, wrap_rows
from reelworks.llm.tokens import Vocabulary
from reelworks.scratch import materialize

SEQUENCE_LENGTH = 2048


def split_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them into chunks of ``capacity`` tokens, with any remainder in the first chunk.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and ``ids`` (bytes of ``vocabulary.id_type``).

    A null or empty text yields one chunk containing the end token. Duplicate rows and rows with null ids are kept.
    """

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_offsets = vocabulary.encode(batch["text"])
            sizes = np.diff(text_offsets)
            counts = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(sizes)), counts)
            chunk_idx = concat_ranges(np.zeros_like(counts), counts)
            end = sizes[doc_idx] - (counts[doc_idx] - 1 - chunk_idx) * capacity
            start = np.maximum(end - capacity, 0)
            offsets, ids_u32 = lengths_to_offsets(end - start), ids.astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids_crc32": pa.array(
                        [zlib.crc32(ids_u32[lo:hi]) for lo, hi in pairwise(offsets)],
                        pa.int64(),
                    ),
                    "ids": to_binary_array(ids, offsets),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"), chunk_batches, schema
    )


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    fill_threshold: float = 0.99,
    group_size: int = 50_000,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, which must not exceed ``capacity``.

    Sequences have no gaps. A task packs about ``group_size`` items at a time. Rounds stop when one group remains, or
    when two groups' underfull bins are too many for one task; those bins are then over half full and cannot be merged.

    Duplicate rows are packed separately, ties are broken by row order, and a null length counts as 0.
    """
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("length")
    indexed = materialize(
        wrap_rows(chunks, F.monotonically_increasing_id().alias("item"), length)
    )
    num_groups = max(math.ceil(indexed.count() / group_size), 1)
    items = indexed.select(
        F.pmod(F.xxhash64("item"), F.lit(num_groups)).alias("group"), "item", "length"
    )

    rounds = [_pack_groups(items, num_groups, capacity)]
    while num_groups > 1:
        underfull = rounds[-1].filter(
            (F.col("item") == F.col("bin"))
            & (F.col("fill") < fill_threshold * capacity)
        )
        fan_in = group_size * num_groups // max(underfull.count(), 1)
        if fan_in < 2:
            break
        num_groups = math.ceil(num_groups / fan_in)
        items = underfull.select(F.col("group") % num_groups, "item", "fill").toDF(
            "group", "item", "length"
        )
        rounds.append(_pack_groups(items, num_groups, capacity))

    assigned = rounds.pop().select("item", "bin", "offset")
    for previous_round in reversed(rounds):
        joined = previous_round.join(
            assigned.toDF("bin", "outer_bin", "shift"), "bin", "left"
        )
        assigned = joined.selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return unwrap_rows(
        indexed.join(assigned, "item"), sequence_id=F.col("bin"), offset=F.col("offset")
    )


def assemble(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids``, plus chunk ``doc_ids`` and ``lengths`` in order."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select("sequence_id", ids, "parts.doc_id", "parts.length").toDF(
        "sequence_id", "ids", "doc_ids", "lengths"
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order into the fullest bin that fits. Return bin ids (each bin's first item index) and offsets."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    for item, length in enumerate(lengths):
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx == len(free_sizes):
            bin_id, free_size = item, capacity
        else:
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del bins_by_free_size[free_size], free_sizes[best_fit_idx]
        bins[item], offsets[item] = bin_id, capacity - free_size
        if free_size - length not in bins_by_free_size:
            insort(free_sizes, free_size - length)
        bins_by_free_size.setdefault(free_size - length, []).append(bin_id)
    return bins, offsets


def _pack_groups(items: DataFrame, num_groups: int, capacity: int) -> DataFrame:
    """Run one packing round, returning each ``item`` with its ``bin``, its ``offset`` and the bin's total ``fill``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        fills = np.bincount(bins, lengths).astype(np.int64)[bins]
        return pa.table(
            {
                "group": group["group"],
                "item": ids,
                "bin": ids[bins],
                "offset": offsets,
                "fill": fills,
            }
        )

    prepare_workers(items.sparkSession)
    num_tasks = min(
        num_groups, int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = "group bigint, item bigint, bin bigint, offset bigint, fill bigint"
    return materialize(
        items.repartition(num_tasks, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )
