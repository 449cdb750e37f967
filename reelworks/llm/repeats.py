"""Exact substring deduplication: remove long word spans that repeat in a corpus, using one FM-index per shard.

Searching every shard for every document would cost O(documents * shards), so the corpus is sharded by content.
Documents are split into ``passages`` and partitioned by anchor, which puts all copies of a window in the same index.

1. Count the anchors. A passage whose anchor occurs once contains no duplicate window, so its text is not extracted.
2. Index each shard's distinct passages and run a backward search over them. The matching statistics give the
   intervals that occur at least twice and meet the minimum length.
3. Join the intervals back to the documents that contain the passages.

Hashes only determine where passages are compared; matching uses the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import WordSpans, concat_ranges
from reelworks.llm.batches import (
    map_batches,
    get_chunk_slices,
    make_text_udf,
    rebatch_by_key,
)
from reelworks.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    bind_once,
    unwrap_rows,
    wrap_rows,
)
from reelworks.llm.fm_index import SEPARATOR, FMIndex
from reelworks.llm.passages import MAX_WINDOWS, Passages
from reelworks.scratch import (
    materialize_lookup,
    materialize,
    new_scratch_path,
    scratch_scope,
    eager_shuffle_cleanup,
    write_table,
)

WINDOW_WORDS = 35

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_passages: int = 8192,
    crowded_above: int = 1024,
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` words that also occurs at another position in any document.

    All occurrences are removed, including the first. Adds ``n_words``, ``n_removed`` and ``removed``, the disjoint spans
    of word offsets (``start`` zero-based, ``end`` exclusive). Whitespace between the remaining words is preserved.

    Each index holds about ``shard_passages`` passages. An anchor with more than ``crowded_above`` distinct passages is a
    hot key, and its windows are distributed across all shards. Neither setting affects the result.

    Every row is returned. Null texts and texts shorter than the window are unchanged. Duplicate rows count as separate
    occurrences, and ids may be null.
    """
    spark = docs.sparkSession
    texts = docs.select(*document_key(), "text")
    spans_path = new_scratch_path(spark, "repeats")
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        passages = _split_hot_anchors(
            materialize(_find_candidate_passages(texts, window)), window, crowded_above
        )
        digest = F.substring(F.unhex(F.sha2("words", 256)), 1, 16).alias("digest")
        distinct_passages = (
            passages.groupBy("anchor", "words")
            .agg((F.count("*") > 1).alias("doubled"))
            .select("*", digest)
        )
        intervals = materialize_lookup(
            _search_shards(distinct_passages, window, shard_passages)
        )
        span = F.expr("struct(offset + start AS start, offset + end AS end)")
        matches = passages.select(*DOCUMENT_KEY_COLUMNS, "offset", digest).join(
            intervals, "digest"
        )
        spans = write_table(
            matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                F.collect_set(span).alias("spans")
            ),
            spans_path,
        )

    return_type = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"
    removal_result = make_text_udf(spark, _remove_spans, return_type)(
        F.col("row.text"), F.sort_array("spans")
    )
    deduplicated = (
        wrap_rows(docs, *document_key())
        .join(spans, DOCUMENT_KEY_COLUMNS, "left")
        .withColumn("cut", removal_result)
    )
    return unwrap_rows(
        deduplicated,
        **{
            name: F.col("cut")[name]
            for name in ("text", "n_words", "n_removed", "removed")
        },
    )


def _iter_passage_chunks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, WordSpans, Passages]]:
    for batch in batches:
        for chunk_slice in get_chunk_slices(batch["text"]):
            words = WordSpans.of(batch["text"][chunk_slice])
            yield batch[chunk_slice], words, Passages.of(words, window)


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return passages with a repeated anchor: ``DOCUMENT_KEY_COLUMNS``, ``offset``, ``anchor`` and space-joined ``words``.

    Only anchors that occur once are joined back to their documents, as an exclusion list. Frequent anchors are only
    counted, which each task pre-aggregates before the shuffle, so they cause no skew.
    """

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, passages in _iter_passage_chunks(batches, window):
            yield _to_passage_batch(chunk, passages).append_column(
                "recurs", pa.array(passages.recurs)
            )

    def extract_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, words, passages in _iter_passage_chunks(batches, window):
            row_indices = pc.list_parent_indices(chunk["unique"]).to_numpy()
            is_unique_start = np.zeros(len(words.starts), bool)
            is_unique_start[
                words.bounds[row_indices] + chunk["unique"].flatten().to_numpy()
            ] = True
            first_word = words.bounds[passages.text] + passages.offset
            is_candidate = ~is_unique_start[first_word]
            starts, ends = (
                words.starts[first_word[is_candidate]],
                words.ends[(first_word + passages.windows + window - 2)[is_candidate]],
            )
            data = words.data.tobytes()
            raw_passages = [
                data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            ]
            normalised = pc.binary_join(
                pc.ascii_split_whitespace(pa.array(raw_passages, pa.string())), " "
            )
            yield _to_passage_batch(chunk, passages).filter(is_candidate).append_column(
                "words", normalised
            )

    base_schema = "id bigint, checksum bigint, offset bigint, anchor bigint"
    anchors = map_batches(texts, extract_anchors, f"{base_schema}, recurs boolean")
    location_aggs = [
        F.first(name).alias(name) for name in (*DOCUMENT_KEY_COLUMNS, "offset")
    ]
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("hits"), *location_aggs
    )
    unique_offsets = (
        anchor_counts.filter("hits = 1")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list("offset").alias("unique"))
    )
    return map_batches(
        texts.join(materialize(unique_offsets), DOCUMENT_KEY_COLUMNS, "left"),
        extract_candidates,
        f"{base_schema}, words string",
    )


def _to_passage_batch(chunk: pa.RecordBatch, passages: Passages) -> pa.RecordBatch:
    keys = {name: chunk[name].take(passages.text) for name in DOCUMENT_KEY_COLUMNS}
    return pa.record_batch(
        {**keys, "offset": passages.offset, "anchor": passages.anchor}
    )


def _split_hot_anchors(
    passages: DataFrame, window: int, crowded_above: int
) -> DataFrame:
    """Reduce skew by splitting passages with a hot anchor, such as a phrase used in many contexts, into single windows.

    Each window is re-keyed by its own hash. All its copies had the same hot anchor, so they remain co-located.
    """
    cardinalities = passages.groupBy("anchor").agg(
        F.count_distinct(F.xxhash64("words")).alias("variety")
    )
    hot_anchors = materialize_lookup(
        cardinalities.filter(F.col("variety") > crowded_above)
    )
    windows = bind_once(
        F.split("words", " "),
        lambda words: F.transform(
            F.sequence(F.lit(1), F.size(words) - window + 1),
            lambda start: F.array_join(F.slice(words, start, window), " "),
        ),
    )
    is_not_hot = F.isnull("variety")
    parts = F.posexplode(F.when(is_not_hot, F.array("words")).otherwise(windows)).alias(
        "shift", "part"
    )
    exploded = passages.join(hot_anchors, "anchor", "left").select(
        *DOCUMENT_KEY_COLUMNS, "offset", "anchor", "variety", parts
    )
    anchor = F.when(is_not_hot, F.col("anchor")).otherwise(F.xxhash64("part"))
    return exploded.select(
        *DOCUMENT_KEY_COLUMNS, F.col("offset") + F.col("shift"), anchor, "part"
    ).toDF(*passages.columns)


def _search_shards(passages: DataFrame, window: int, shard_passages: int) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "anchor", shard_passages):
            yield _find_duplicate_intervals(shard, window)

    by_anchor = passages.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        by_anchor, search_partition, "digest binary, start bigint, end bigint"
    )


def _find_duplicate_intervals(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the word intervals in each passage that cover exactly the windows occurring at least twice in the shard."""
    words = pc.split_pattern(shard["words"], " ")
    offsets = words.offsets.to_numpy()
    symbols = np.insert(
        words.values.dictionary_encode().indices.to_numpy() + 1, offsets[1:], SEPARATOR
    )
    row_indices = np.arange(len(shard))
    lengths = np.diff(offsets)
    starts = offsets[:-1] + row_indices
    index = FMIndex(
        symbols, np.repeat(shard["doubled"].to_numpy(zero_copy_only=False), lengths + 1)
    )

    # One backward search from a passage's end covers every window in the matched suffix. Search the rest individually.
    suffix_match_lengths = index.matching_statistics(
        symbols, starts + lengths, at_least=2, limit=window + MAX_WINDOWS
    )
    n_remaining_windows = lengths - np.maximum(suffix_match_lengths, window)
    inner_ends = concat_ranges(starts + window, n_remaining_windows)
    inner_match_lengths = index.matching_statistics(
        symbols, inner_ends, at_least=2, limit=window
    )

    passage_indices = np.concatenate(
        [row_indices, np.repeat(row_indices, n_remaining_windows)]
    )
    ends = np.concatenate([starts + lengths, inner_ends]) - starts[passage_indices]
    match_lengths = np.concatenate([suffix_match_lengths, inner_match_lengths])
    is_duplicate = match_lengths >= window
    merged_starts, merged_ends = _merge_intervals(
        (starts[passage_indices] + ends - match_lengths)[is_duplicate],
        (starts[passage_indices] + ends)[is_duplicate],
    )
    passage_indices = np.searchsorted(starts, merged_starts, side="right") - 1
    return pa.record_batch(
        {
            "digest": shard["digest"].take(passage_indices),
            "start": merged_starts - starts[passage_indices],
            "end": merged_ends - starts[passage_indices],
        }
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove each span and its trailing whitespace. If the span ends the text, also strip the whitespace before it."""
    words = WordSpans.of(texts)
    data = words.data.tobytes()
    word_counts = words.counts
    output_texts = texts.cast(pa.binary()).to_pylist()
    removed_spans: list[list[tuple[int, int]]] = [[] for _ in output_texts]
    for row in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)):
        starts, ends = _merge_intervals(
            *(field.to_numpy() for field in spans[row].values.flatten())
        )
        removed_spans[row] = list(zip(starts.tolist(), ends.tolist(), strict=True))
        first_word, (position, text_end), segments = (
            words.bounds[row],
            words.text_bounds[row : row + 2],
            [],
        )
        for start, end in removed_spans[row]:
            segment = data[position : words.starts[first_word + start]]
            segments.append(segment if end < word_counts[row] else segment.rstrip())
            position = (
                words.starts[first_word + end] if end < word_counts[row] else text_end
            )
        output_texts[row] = b"".join([*segments, data[position:text_end]])
    n_removed = pa.array(
        [sum(end - start for start, end in row_spans) for row_spans in removed_spans],
        pa.int64(),
    )
    columns = [
        pa.array(output_texts, pa.string()),
        pa.array(word_counts),
        n_removed,
        pa.array(removed_spans, _SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed"]
    )
