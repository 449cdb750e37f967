import io
import random
import struct
import zlib

import numpy as np
import pytest
import zstandard

from reelworks.llm import queries
from reelworks.llm.seekable import CorruptFile, FrameReader, FrameWriter
from reelworks.llm.token_files import TokenFiles
from reelworks.llm.tokens import Vocabulary
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_random_text,
    expected_token_ids,
    sort_rows,
    with_conflicting_columns,
)


def written(*token_sequences):
    stream = io.BytesIO()
    writer = FrameWriter(stream, np.dtype("<u2"), level=1)
    for doc_id, ids in enumerate(token_sequences):
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def test_file_is_valid_zstandard_with_trailing_seek_table():
    content = written([1, 2, 0], [0], [65_535, 0])
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [1, 2, 0, 0, 65_535, 0]
    assert struct.unpack("<IBI", content[-9:]) == (4, 0x80, 0x8F92EAB1)


def test_corruption_is_detected_and_other_frames_remain_readable():
    # Simulate corruption by changing one byte in the first frame.
    content = written([0x4141, 0], [7, 0])
    reader = FrameReader(io.BytesIO(content.replace(b"AA", b"AB", 1)))
    assert reader.ids(1).tolist() == [7, 0]
    with pytest.raises(CorruptFile, match="checksum"):
        reader.ids(0)
    for truncated in (content[:-1], b""):
        with pytest.raises(CorruptFile):
            FrameReader(io.BytesIO(truncated))


def test_multi_file_round_trip_returns_all_documents_in_id_order(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (rng.randrange(-(2**62), 2**62), generate_random_text(rng, rng.randint(0, 80)))
        for _ in range(200)
    ] + build_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    path = str(tmp_path / "token files")
    files = TokenFiles.write(docs_df, path, Vocabulary.load(), tokens_per_file=1000)

    result = TokenFiles(spark, path).read_all().orderBy("start").collect()

    actual = ((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result)
    assert sort_rows(actual) == sort_rows(
        (row[0], expected_token_ids(row[1])) for row in rows
    )
    assert [row.doc_id for row in result] == sorted(
        (row[0] for row in rows), key=lambda key: (key is None, key)
    )
    assert [row.start for row in result] == np.cumsum(
        [0, *(row.n_tokens for row in result[:-1])]
    ).tolist()
    file_names = [row.file for row in files.manifest().orderBy("start").collect()]
    assert len(file_names) > 20 and file_names == sorted(file_names)
    with pytest.raises(FileExistsError):
        TokenFiles.write(docs_df, path, Vocabulary.load())


def test_read_opens_only_committed_files_containing_requested_documents(
    spark, tmp_path
):
    docs_df = documents(spark, [(n, f"text {n}") for n in range(9)])
    files = TokenFiles.write(
        docs_df, str(tmp_path), Vocabulary.load(), tokens_per_file=9
    )
    (tmp_path / "tokens-of-a-lost-executor.zst").write_bytes(b"half")
    (
        tmp_path / files.manifest().filter("array_contains(doc_ids, 0)").first().file
    ).write_bytes(b"")

    result_df = files.read(documents(spark, [(4,), (4,), (8,), (99,), (None,)]))

    assert sorted(result_df.select("doc_id", "start", "n_tokens").collect()) == [
        (4, 12, 3),
        (8, 24, 3),
    ]
    with pytest.raises(Exception, match="CorruptFile"):
        files.read_all().collect()


def test_round_trip_returns_token_checksum_per_document(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    ):
        ids = np.array(expected_token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_round_trip(spark, data_dir).collect()) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        TokenFiles.write(documents(spark, []), str(tmp_path), Vocabulary.load())
        .read_all()
        .collect()
        == []
    )
