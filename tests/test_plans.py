"""Check the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from reelworks.plans import extract, landing, serving
from reelworks.queries import catalog, features, responses
from reelworks.queries.dataset import Dataset
from reelworks.schema import PEOPLE
from reelworks.scratch import materialize_lookup, materialize
from reelworks.sources.responses import ParsedResponses, parse_bodies
from tests.support import get_query_plan


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def parses_before_joining(df: DataFrame) -> bool:
    plan = get_query_plan(df, "simple")
    return plan.index("Join") < plan.index("Generate")


def test_training_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(features.training_base(spark, data_dir))
    assert (
        "GreaterThan(budget,50000.0)" in plan
        and "EqualTo(status,Released)" in plan
        and "overview" not in plan
    )


def test_credits_are_partially_aggregated_before_a_single_shuffle(spark, data_dir):
    plan = get_query_plan(responses.parse_credits(spark, data_dir), "simple")
    assert re.findall(r"Exchange|partial_max_by", plan) == [
        "Exchange",
        "partial_max_by",
    ]
    assert "EqualTo(entity,credits)" in plan


def test_compaction_partially_aggregates_bodies_before_shuffle(spark, data_dir):
    plan = get_query_plan(
        landing.get_current_responses(Dataset(spark, data_dir).responses)
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        shuffle_inputs
        and "body#" not in "".join(shuffle_inputs)
        and "partial_max_by" in plan
    )


def test_single_scan_parses_valid_and_rejected_responses(spark, data_dir):
    log = Dataset(spark, data_dir).responses.log
    assert re.findall(
        "FileScan|Exchange", get_query_plan(parse_bodies(log), "simple")
    ) == ["FileScan"]
    parsed = ParsedResponses.of(log)
    assert not any(
        "from_json" in get_query_plan(df)
        for df in (parsed.bad(), extract.extract_current_rows(parsed, PEOPLE))
    )


def test_prebuilt_title_index_is_queried_without_regenerating_ngrams(
    spark, data_dir, monkeypatch
):
    dataset = Dataset(spark, data_dir)
    index = serving.index_titles(dataset.movies)
    monkeypatch.delattr("reelworks.operators.substrings._text_grams")
    assert "Generate" not in get_query_plan(
        serving.resolve_titles(dataset.calls, index)
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        catalog.in_production_top10(spark, data_dir)
    )
    for query in (features.top50_link_ids, responses.weekly_popularity_risers):
        assert re.search(
            r"WindowGroupLimit .* Partial",
            get_query_plan(query(spark, data_dir), "simple"),
        )


def test_raw_bodies_are_filtered_by_broadcast_but_never_shuffled(
    spark, data_dir, configure
):
    person_ids = materialize(spark.range(10).toDF("person_id"))

    def extract_people() -> DataFrame:
        filtered = Dataset(spark, data_dir).responses.narrowed_to(person_ids)
        return extract.extract_current_rows(filtered, PEOPLE)

    assert not parses_before_joining(extract_people())
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert parses_before_joining(
        extract_people().join(person_ids, "person_id", "left_semi")
    )


def test_aqe_splits_skewed_partition_in_large_lookup_join(
    spark, configure, no_broadcasts
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "xxhash64(id) AS payload"
    )
    joined = df.join(materialize_lookup(df.groupBy("key").count()), "key")
    assert len(joined.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined, "simple")
