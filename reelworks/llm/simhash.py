"""Near-duplicate detection: group documents whose SimHash fingerprints are close, directly or transitively.

Exact duplicates share a fingerprint, so only distinct fingerprints are joined. Two fingerprints within Hamming distance
``d`` match on at least one of any ``d + 1`` disjoint sets of bits. Fingerprints that match on such a set form one trie,
and each task self-joins its tries (see ``hamming_trie``). Oversized tries are split recursively on the remaining bits.
Tasks emit groups instead of pairs, and the groups are merged with connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelworks.llm.batches import map_batches, make_text_udf, rebatch_by_key
from reelworks.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from reelworks.llm.hamming_trie import find_component_roots
from reelworks.operators.graph import components
from reelworks.scratch import materialize_lookup, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_TRIE_KEYS = 50_000

_SEED = 42
_HASH_BATCH_SIZE = 1 << 14


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. Only ASCII letters are lowercased.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_trie_keys: int = MAX_TRIE_KEYS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    A text shorter than ``shingle_words`` is a single shingle. Null and empty texts have fingerprint 0, which is matched
    like any other. Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    Columns other than ``doc_id`` and ``text`` are ignored, and ``max_trie_keys`` does not affect the result.
    """
    grouped = _with_group_representatives(
        docs, shingle_words, max_distance, max_trie_keys
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_trie_keys: int = MAX_TRIE_KEYS,
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, from each group found by ``find_near_duplicate_groups``."""
    grouped = _with_group_representatives(
        docs, shingle_words, max_distance, max_trie_keys
    )
    representative_keys = materialize(
        grouped.filter("id = leader.id AND checksum = leader.checksum").select(
            *DOCUMENT_KEY_COLUMNS
        )
    )
    representatives = wrap_rows(docs, *document_key()).join(
        representative_keys, DOCUMENT_KEY_COLUMNS, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
    )
    return unwrap_rows(
        representatives.withColumn("copy", row_number).filter("copy = 1")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_trie_keys: int = MAX_TRIE_KEYS
) -> DataFrame:
    """Return each ``fingerprint`` that has a near match, with its ``component``. Input values must be distinct."""

    def self_join_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "trie", max_trie_keys):
            trie_ids = batch["trie"].to_numpy()
            keys = batch["fingerprint"].to_numpy()
            keys = keys[np.lexsort((keys.view(np.uint64), trie_ids))]
            offsets = np.flatnonzero(
                np.concatenate([[True], trie_ids[1:] != trie_ids[:-1], [True]])
            )
            roots = find_component_roots(keys.view(np.uint64), offsets, max_distance)
            has_match = np.bincount(roots)[roots] > 1
            yield pa.record_batch(
                {"member": keys[has_match], "team": keys[roots[has_match]]}
            )

    by_trie = _partition_into_tries(
        fingerprints, max_distance, max_trie_keys
    ).repartition("trie")
    groups = map_batches(
        by_trie.sortWithinPartitions("trie"),
        self_join_tries,
        "member bigint, team bigint",
    )
    return components(materialize(groups.distinct())).withColumnRenamed(
        "member", "fingerprint"
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, max_trie_keys: int
) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY_COLUMNS``, ``doc_id``, ``fingerprint`` and ``leader``.

    ``leader`` is a struct holding the ``doc_id`` and key columns of the group's representative document.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_col = make_text_udf(docs.sparkSession, compute_fingerprints, "bigint")(
        F.col("text")
    )
    fingerprinted = materialize(
        docs.select(*document_key(), "doc_id", fingerprint_col.alias("fingerprint"))
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", *DOCUMENT_KEY_COLUMNS
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )

    matches = link_fingerprints(distinct_fingerprints, max_distance, max_trie_keys)
    representatives = materialize_lookup(
        distinct_fingerprints.join(matches, "fingerprint")
        .groupBy("component")
        .agg(F.min("leader").alias("overall"))
    )
    merged = distinct_fingerprints.join(
        matches.join(representatives, "component"), "fingerprint", "left"
    )
    representative_lookup = materialize_lookup(
        merged.selectExpr("fingerprint", "coalesce(overall, leader) AS leader")
    )
    return fingerprinted.join(representative_lookup, "fingerprint")


def _partition_into_tries(
    fingerprints: DataFrame, max_distance: int, max_trie_keys: int
) -> DataFrame:
    """Return ``trie`` and ``fingerprint`` rows such that fingerprints within ``max_distance`` share a trie.

    All keys in a trie match on the bits of its mask.
    """
    # A trie with fewer keys than this may not have enough unmasked bits to split on.
    limit = max(max_trie_keys, 2**max_distance)
    pending, masks, assigned = (
        fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        expanded_masks = F.map_from_arrays(
            F.lit(masks).cast("array<bigint>"),
            F.lit([_expand_masks(mask, max_distance + 1) for mask in masks]),
        )
        exploded = pending.select(
            "fingerprint", F.explode(expanded_masks[F.col("mask")]).alias("mask")
        )
        exploded = exploded.withColumn(
            "trie", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        oversized = materialize_lookup(
            exploded.groupBy("trie", "mask").count().filter(F.col("count") > limit)
        )
        assigned.append(
            exploded.join(oversized, ["trie", "mask"], "left_anti").select(
                "trie", "fingerprint"
            )
        )
        pending = exploded.join(oversized, ["trie", "mask"], "left_semi")
        masks = [row["mask"] for row in oversized.select("mask").distinct().collect()]
    return reduce(DataFrame.union, assigned)


def _expand_masks(mask: int, num_parts: int) -> list[int]:
    """Extend the mask with each of ``num_parts`` disjoint sets of its unset bits. Masks are signed, like a bigint."""
    unset_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[part::num_parts]) for part in range(num_parts)]
