import math
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest

from reelworks.llm import queries
from reelworks.llm.packing import assemble, pack_best_fit, split_into_chunks, pack
from reelworks.llm.tokens import Vocabulary
from reelworks.sources.frames import create_local_df
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    build_edge_case_rows,
    expected_token_ids,
    sort_rows,
    with_conflicting_columns,
)


def sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = []
    sorted_rows = sorted(
        packed_rows, key=lambda row: (row.sequence_id, row.offset, row.length or 0)
    )
    for _, group in groupby(sorted_rows, key=lambda row: row.sequence_id):
        chunks = list(group)
        *offsets, total = accumulate((row.length or 0 for row in chunks), initial=0)
        assert [row.offset for row in chunks] == offsets
        lengths.append(total)
    return lengths


def test_best_fit_assigns_each_item_to_fullest_bin_with_capacity():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    bin_loads = {}
    for length, bin_id, offset in zip(
        lengths, *pack_best_fit(lengths, 100), strict=True
    ):
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max((x for x in bin_loads.values() if x + length <= 100), default=0)
        )
        bin_loads[bin_id] = offset + length
    with pytest.raises(ValueError, match="does not fit"):
        pack_best_fit([101], 100)


def test_chunking_and_packing_preserve_all_tokens(spark):
    capacity = 64
    rows = [*build_edge_case_rows(), (1, " a" * 63), (2, " a" * 64), (3, " a" * 127)]
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = expected_token_ids(text)
        ends = range(
            len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
        )
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            chunk = np.array(token_ids[start:end], "<u4")
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(chunk),
                    chunk.astype("<u2").tobytes(),
                )
            )

    chunks = split_into_chunks(
        with_conflicting_columns(documents(spark, rows)), Vocabulary.load(), capacity
    )
    packed_df = pack(with_conflicting_columns(chunks), capacity, group_size=500)
    packed_rows = packed_df.collect()

    assert sort_rows(row[:6] for row in packed_rows) == sort_rows(
        expected
    ) and preserves_conflicting_columns(packed_rows)
    assert max(sequence_lengths(packed_rows)) == capacity
    sequences = {row.sequence_id: row.ids for row in assemble(packed_df).collect()}
    assert all(
        sequences[row.sequence_id][2 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_underfull_bins_are_merged_hierarchically(spark):
    # A group of eight such chunks fills a tenth of a sequence, so it takes three merge levels to fill one.
    chunks = create_local_df(
        spark, [(1 + n % 3,) for n in range(400)] + [(None,)], "length int"
    )
    lengths = sequence_lengths(pack(chunks, capacity=170, group_size=8).collect())
    assert sum(lengths) == 799 and max(lengths) <= 170 and len(lengths) <= 7


def test_padding_overhead_is_under_one_percent_on_real_documents(spark, data_dir):
    lengths = sequence_lengths(queries.pack_sequences(spark, data_dir).collect())
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(
        1.01 * sum(lengths) / 2048
    )


def test_empty_corpus_produces_no_sequences(spark):
    assert (
        assemble(
            pack(split_into_chunks(documents(spark, []), Vocabulary.load()))
        ).collect()
        == []
    )
