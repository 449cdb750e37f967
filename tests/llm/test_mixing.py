import random
import re
from collections import Counter

import pytest

from reelworks.llm import queries
from reelworks.llm.mixing import MixBudget, assign_cyclic_weights, mix_corpus, plan_mix
from reelworks.sources.frames import create_local_df
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    build_edge_case_rows,
    generate_random_text,
    sort_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_query_plan


def build_weights_df(spark, **weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)
    }
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * words_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def test_every_source_meets_target_word_count_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["Z", "a", "é", "😀", "\uffff", None]
    rows = [
        (n, generate_random_text(rng, rng.randint(0, 300)), "en", rng.choice(sources))
        for n in range(400)
    ]
    rows += [*build_edge_case_rows(), (-1, "", "en", "wordless")]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    docs = with_conflicting_columns(documents(spark, rows))

    plan_rows = plan_mix(
        docs.selectExpr("*", "'replaced' AS size"), assign_cyclic_weights(docs)
    ).collect()

    assert sort_rows(row[:4] for row in plan_rows) == sort_rows(
        rows
    ) and preserves_conflicting_columns(plan_rows)
    assert all(
        0 <= row.taken <= 2 * row.size and row.size == len(split_words(row.text))
        for row in plan_rows
    )
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1

    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert sort_rows(
        plan_mix(docs.repartition(5), assign_cyclic_weights(docs)).collect()
    ) == sort_rows(plan_rows)


def test_mix_repeats_full_epochs_and_truncates_one_document_at_word_boundary(spark):
    rows = [
        (1, " a b\n c  d", "en", "books"),
        (2, "e f g h", "en", "unweighted"),
        (3, None, "en", "books"),
    ]
    docs = documents(spark, rows)
    mixed = mix_corpus(
        docs,
        build_weights_df(spark, books=1.0, absent=9.0),
        MixBudget(share=11 / 8, max_epochs=3),
    )
    assert mixed.columns == [*docs.columns, "epoch"]
    assert sorted(mixed.select("epoch", "text").collect()) == [
        (0, " a b\n c  d"),
        (1, " a b\n c  d"),
        (2, " a b\n c"),
    ]


def test_seed_determines_documents_sampled_for_partial_epoch(spark):
    docs = documents(spark, [(n, "word", "en", "web") for n in range(200)])
    plans = (
        plan_mix(docs, build_weights_df(spark, web=1.0), MixBudget(share=0.5), seed)
        for seed in (1, 2)
    )
    first, second = (
        {row.doc_id for row in plan.filter("taken > 0").collect()} for plan in plans
    )
    assert len(first) == len(second) == 100 and 30 < len(first & second) < 70


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    docs = documents(spark, [(1, "a b", "en", "x"), (2, "c", "en", "y")])
    plan = plan_mix(docs, build_weights_df(spark, x=1.0, y=7.0), MixBudget(share=10))
    assert sorted(plan.select("doc_id", "taken").collect()) == [(1, 4), (2, 2)]


def test_empty_corpus_produces_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_corpus(docs, assign_cyclic_weights(docs)).collect() == []


def test_planning_avoids_python_udfs_and_shuffling_text(spark, data_dir):
    plan = get_query_plan(queries.mix_sources(spark, data_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        shuffle_inputs
        and not re.search(r"\b(text|row)#", "".join(shuffle_inputs))
        and not re.search("Python|Arrow", plan)
    )
