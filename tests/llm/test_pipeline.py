import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from reelworks.scratch import materialize
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    build_edge_case_rows,
    generate_random_text,
    expected_token_ids,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, generate_random_text(rng, 80), "en", f"source {n % 4}") for n in range(40)
    ]
    clean_rows += [
        (n, generate_random_text(rng, 80, "qrstuvwxyzé"), "fr", None)
        for n in range(40, 50)
    ]
    shared_span = generate_random_text(rng, 60)
    overlapping_rows = [
        (
            n,
            f"{generate_random_text(rng, 200)} {shared_span} {generate_random_text(rng, 200)}",
            "en",
            "web",
        )
        for n in (60, 61)
    ]
    rows = [
        *clean_rows,
        *overlapping_rows,
        (70, clean_rows[0][1], "en", "web"),
        (71, "404 !!!", "en", "web"),
        *build_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    language_filtered, deduplicated, spans_removed, mixed, packed = results

    assert {row.doc_id for row in language_filtered} >= {
        *range(50),
        60,
        61,
        70,
    } and all(row.text for row in language_filtered)
    assert not {row.doc_id for row in deduplicated} & {70, 71} and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert {row[:4] for row in spans_removed} >= set(clean_rows)
    assert [
        len(split_words(row.text)) for row in spans_removed if row.doc_id in (60, 61)
    ] == [400, 400]
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (spans_removed, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 4
        and max(Counter(row.text for row in mixed).values()) == 2
    )
    assert all(
        row.n_chars == len(row.text) for row in mixed
    ) and preserves_conflicting_columns(mixed)
    packed_token_counts = Counter(
        (row.doc_id, token)
        for row in packed
        for token in np.frombuffer(row.ids, "<u2").tolist()
    )
    assert packed_token_counts == Counter(
        (row.doc_id, token) for row in mixed for token in expected_token_ids(row.text)
    )


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
