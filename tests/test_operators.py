"""Compare the distributed operators with brute-force results on skewed inputs."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from reelworks.operators import graph, products, skew
from reelworks.operators.ranks import exact_median, exact_quantile
from reelworks.operators.substrings import NGramIndex
from reelworks.operators.versions import build_scd2_history
from reelworks.sources.frames import create_local_df
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("no_broadcasts")

MEMBERSHIP_SCHEMA = "member bigint, team bigint"


def test_scd2_history_merges_versions_across_hour_boundaries(spark):
    rng = random.Random(1)
    readings = [
        (
            key,
            datetime(2026, 1, 1, 22) + timedelta(minutes=10 * rng.randrange(40)),
            seq,
            rng.choice([*"aaaab", None]),
        )
        for seq, key in enumerate(
            [0] * 300 + [rng.randrange(1, 40) for _ in range(200)]
        )
    ]
    expected = []
    for key, history in groupby(sorted(readings), key=lambda reading: reading[0]):
        runs = [
            list(run) for _, run in groupby(history, key=lambda reading: reading[3])
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, run[0][3], run[0][1], end_times[n], len(run))
            for n, run in enumerate(runs)
        ]
    df = create_local_df(
        spark, readings, "id int, at timestamp_ntz, seq int, status string"
    )
    assert (
        collect_sorted_rows(build_scd2_history(df, "id", "at", "seq", ["status"]))
        == expected
    )


def test_quantile_and_median_are_exact_beyond_sketch_precision(spark):
    rng = random.Random(2)
    groups = {
        "large": [rng.getrandbits(62) for _ in range(120_000)],
        "equal as doubles": [2**60 + n for n in range(50)],
        "tied": [1, 1, 1, 5, 5, 5],
        "single": [7],
        "odd": [3, 1, 2],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("odd", None),
        ("unknown", None),
    ]
    df = create_local_df(spark, rows, "name string, amount bigint").repartition(5)
    quantiles = exact_quantile(df, ["name"], "amount", Fraction(1, 5))
    medians = exact_median(
        df.withColumn("amount", F.col("amount").cast("double")), ["name"], "amount"
    )
    assert dict(quantiles.collect()) == {
        name: sorted(xs)[math.ceil(len(xs) / 5) - 1] for name, xs in groups.items()
    }
    assert dict(medians.collect()) == {
        name: statistics.median(map(float, xs)) for name, xs in groups.items()
    }


def test_ngram_index_matches_brute_force_substring_search(spark):
    rng = random.Random(3)
    texts = [
        "",
        "a" * 40,
        *("".join(rng.choices("ab %_\\é😀", k=rng.randint(1, 30))) for _ in range(150)),
    ]

    def random_substring():
        text = rng.choice(texts)
        start = rng.randint(0, len(text))
        return text[start : start + rng.choice([1, 2, 3, 5, 7, 11, 13, 20])]

    searches = [
        [""],
        ["z"],
        ["a" * 41],
        *([random_substring() for _ in range(rng.randint(1, 3))] for _ in range(300)),
    ]
    texts_df = create_local_df(
        spark, enumerate(texts), "text_id int, text string"
    ).withColumn("weight", F.lit(2))
    searches_df = create_local_df(
        spark, [(parts,) for parts in searches], "parts array<string>"
    )
    expected = {
        (tuple(s), key)
        for s in searches
        for key, text in enumerate(texts)
        if all(part in text for part in s)
    }
    matches_df = NGramIndex(texts_df).matches(searches_df)
    assert sorted(
        (tuple(row.parts), row.text_id) for row in matches_df.collect()
    ) == sorted(expected)

    ids_by_search = {
        parts: [key for _, key in pairs]
        for parts, pairs in groupby(sorted(expected), lambda pair: pair[0])
    }
    summary = sorted(
        (tuple(parts), *rest)
        for parts, *rest in NGramIndex(texts_df, searches_df)
        .summarize(searches_df)
        .collect()
    )
    assert summary == [
        (parts, 2 * len(keys), keys[0]) for parts, keys in ids_by_search.items()
    ]


def test_single_character_search_is_summarized_without_postings(spark, monkeypatch):
    index = NGramIndex(
        spark.range(100).selectExpr("id AS text_id", "'a' || id AS text", "1 AS weight")
    )
    monkeypatch.setattr(index, "_holders", index._holders.limit(0))
    assert index.summarize(
        create_local_df(spark, [(["a"],)], "parts array<string>")
    ).collect() == [(["a"], 100, 0)]


def test_combinations_are_unchanged_by_tiling_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(products, "ROWS_PER_TILE", 2)
    sizes = {
        1: (0, 0, 0),
        2: (3, 0, 9),
        3: (12, 2, 1),
        4: (1, 1, 1),
        5: (0, 5, 0),
        99: (4, 4, 4),
    }
    choices = [
        create_local_df(
            spark,
            [(key, n) for key, size in sizes.items() for n in range(size[i])],
            f"id int, c{i} int",
        )
        for i in range(3)
    ]
    base_df = create_local_df(spark, [(key,) for key in range(1, 6)], "id int")
    expected = [
        (key, *row)
        for key in range(1, 6)
        for row in product(*(range(n) or [None] for n in sizes[key]))
    ]
    assert (
        collect_sorted_rows(products.combinations(base_df, "id", choices)) == expected
    )


def test_cooccurring_pairs_match_brute_force(spark):
    rng = random.Random(4)
    left, right = (
        {
            (rng.randrange(25), rng.choice([0, 0, 1, rng.randrange(30)]))
            for _ in range(count)
        }
        for count in (90, 200)
    )
    cooccurrences = [
        (a, b, team)
        for a, team in left
        for b, right_team in right
        if team == right_team and a != b
    ]
    pair_counts = Counter((a, b) for a, b, _ in cooccurrences)
    pairs = products.find_cooccurring_pairs(
        create_local_df(spark, left, MEMBERSHIP_SCHEMA),
        create_local_df(spark, right, MEMBERSHIP_SCHEMA),
    )
    assert collect_sorted_rows(pairs) == sorted(
        row for row in cooccurrences if pair_counts[row[:2]] > 1
    )


def test_cooccurring_pairs_avoid_cross_product_of_hot_team(spark):
    def make_memberships(offset):
        return spark.range(50_000).selectExpr(
            f"id + {offset} AS member", "explode(array(-1, id)) AS team"
        )

    assert (
        products.find_cooccurring_pairs(
            make_memberships(0), make_memberships(50_000)
        ).count()
        == 100_000
    )


def test_multiple_hot_teams_are_each_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(products, "ROWS_PER_TILE", 100)
    partitions_per_team = {}
    original_combinations = products.combinations

    def spy_combinations(*args):
        pairs = original_combinations(*args)
        with_partition_id = pairs.withColumn("task", F.spark_partition_id())
        partitions_per_team.update(
            with_partition_id.groupBy("team").agg(F.count_distinct("task")).collect()
        )
        return pairs

    def make_memberships(offset):
        return spark.range(60).selectExpr(
            f"id + {offset} AS member", "explode(array(1L, 2L, 3L)) AS team"
        )

    monkeypatch.setattr(products, "combinations", spy_combinations)
    assert (
        products.find_cooccurring_pairs(
            make_memberships(0), make_memberships(60)
        ).count()
        == 3 * 60 * 60
    )
    assert len(partitions_per_team) == 2 and min(partitions_per_team.values()) > 4


@pytest.fixture(scope="module")
def network():
    """Build a graph with a hot member and team, an attached chain, a long disconnected chain and an isolated member."""
    rng = random.Random(5)
    memberships = {(rng.randrange(60), rng.randrange(40)) for _ in range(80)}
    memberships |= {(0, team) for team in range(30)} | {
        (member, 0) for member in range(30)
    }
    memberships |= {(0, 100)} | {
        (100 + n, 100 + n + step) for n in range(5) for step in (0, 1)
    }
    memberships |= {
        (1000 + n + step, 1000 + n) for n in range(300) for step in (0, 1)
    } | {(-7, 5000)}
    teams = defaultdict(set)
    neighbours = defaultdict(set)
    for member, team in memberships:
        teams[team].add(member)
    for member, team in memberships:
        neighbours[member] |= teams[team]
    return memberships, teams, neighbours


def traverse_graph(start, neighbours):
    visited, frontier = {start: (None, 0)}, {start}
    while frontier:
        next_frontier = set().union(*(neighbours[member] for member in frontier)) - set(
            visited
        )
        for member in next_frontier:
            predecessor = min(neighbours[member] & frontier)
            visited[member] = (predecessor, visited[predecessor][1] + 1)
        frontier = next_frontier
    return visited


def test_connected_components_handle_long_chains(spark, network):
    memberships, _, neighbours = network
    components = graph.components(
        create_local_df(spark, memberships, MEMBERSHIP_SCHEMA)
    )
    actual = [
        sorted(row[1])
        for row in components.groupBy("component")
        .agg(F.collect_list("member"))
        .collect()
    ]
    assert sorted(map(tuple, actual)) == sorted(
        {tuple(sorted(traverse_graph(member, neighbours))) for member in neighbours}
    )


def test_distances_return_shortest_paths_with_lowest_predecessor_id(spark, network):
    memberships, _, neighbours = network
    distances = graph.distances(
        create_local_df(spark, memberships, MEMBERSHIP_SCHEMA),
        create_local_df(spark, [(0,)], "member bigint"),
    )
    assert {
        member: (predecessor, distance)
        for member, predecessor, distance in distances.collect()
    } == traverse_graph(0, neighbours)


def test_pagerank_is_unchanged_by_salting_hot_keys(
    spark, network, monkeypatch, configure
):
    memberships, teams, neighbours = network
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    configure("spark.sql.shuffle.partitions", "32")
    df = create_local_df(spark, memberships, MEMBERSHIP_SCHEMA)
    assert [
        list(skew.HotKeys.find(df, column).shards) for column in ("member", "team")
    ] == [[0], [0]]

    degrees = Counter(member for member, _ in memberships)
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(6):
        contributions = {
            team: statistics.fmean(scores[m] / degrees[m] for m in members)
            for team, members in teams.items()
        }
        scores = dict.fromkeys(neighbours, 0.15 / len(neighbours))
        for member, team in memberships:
            scores[member] += 0.85 * contributions[team]
    assert {
        row.member: row.score for row in graph.compute_pagerank(df, 6, 0.85).collect()
    } == pytest.approx(scores)
