import math
from datetime import date

import numpy
import pytest

from reelworks.functions.rules import is_trainable
from reelworks.ml import samples
from reelworks.ml.evaluation import fit_budget_baseline
from reelworks.ml.features import FeatureSpace
from reelworks.queries import features
from reelworks.queries.sql_texts import load_sql
from reelworks.schema import MOVIES
from reelworks.sources.folder import Folder
from reelworks.sources.links import read_stored_links
from tests.builders import TRAINABLE, make_catalog, frame
from tests.support import connect_duckdb, collect_sorted_rows


def test_vectors_and_wide_table_match_sparse_matrix_in_vocabulary_order(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    connection = connect_duckdb(data_dir)
    feature_indices = {
        name: index
        for index, name, _ in connection.sql(load_sql("feature_vocabulary")).fetchall()
    }
    expected = {}
    for movie_id, name, value in connection.sql(load_sql("feature_matrix")).fetchall():
        expected.setdefault(movie_id, numpy.zeros(len(feature_indices), numpy.float32))[
            feature_indices[name]
        ] = value

    wide_df = features.feature_matrix_wide(spark, data_dir)
    wide_df.write.parquet(str(tmp_path / "wide"))
    vectors = features.feature_vectors(spark, data_dir).collect()
    for actual in (
        {row.movie_id: row.features for row in vectors},
        {row[0]: row[1:] for row in wide_df.collect()},
    ):
        assert actual.keys() == expected.keys()
        numpy.testing.assert_allclose(
            [actual[key] for key in expected], list(expected.values()), atol=1e-6
        )
    assert any(row.popularity is None for row in vectors)


def test_edge_case_movies_are_encoded_without_nulls_or_infinities(spark, tmp_path):
    movies = [
        {"movie_id": 1, **TRAINABLE, "original_language": "", "runtime": None},
        {
            "movie_id": 2,
            **TRAINABLE,
            "original_language": "it's",
            "runtime": 90.0,
            "release_date": date(2015, 3, 1),
        },
        {"movie_id": 3, "budget": 1e300, "original_language": "unseen"},
    ]
    snapshot = make_catalog(
        spark, tmp_path, movies=movies, movie_people=[(2, -7, 1), (2, -7, 2), (3, 8, 1)]
    ).snapshot()
    movies = snapshot.read(MOVIES)
    links = read_stored_links(snapshot)
    space = FeatureSpace.fit(movies, links)
    space.save(Folder(spark, str(tmp_path / "space")))

    assert space.names[5:] == ["lang_", "lang_it's", "person_id_-7"]
    assert FeatureSpace.load(Folder(spark, str(tmp_path / "space"))) == space
    training_vectors = space.with_vectors(movies.filter(is_trainable()), links).select(
        "movie_id", "features"
    )
    assert collect_sorted_rows(training_vectors) == [
        (1, [0, 0, 0, 0, -1, 1, 0, 0]),
        (2, [0, 0, 0, 1, 0, 0, 1, 1]),
    ]
    serving_vectors = dict(
        space.with_fixed_scaling()
        .with_vectors(movies, links)
        .select("movie_id", "features")
        .collect()
    )
    assert serving_vectors[1] == pytest.approx([-0.49, 0, 0.5, 0, -1, 0, 0, 0])
    assert math.isfinite(serving_vectors[3][0]) and serving_vectors[3][1:] == [0] * 7


def test_sparse_vectors_match_dense_with_high_cardinality_languages(spark, tmp_path):
    movies = [
        {"movie_id": n, **TRAINABLE, "budget": 1e6 + n, "original_language": f"{n:05d}"}
        for n in range(10_050)
    ]
    snapshot = make_catalog(
        spark, tmp_path, movies=movies, movie_genres=[(10_040, 5)]
    ).snapshot()
    space = FeatureSpace.fit(snapshot.read(MOVIES), read_stored_links(snapshot))
    encoded_df = space.with_codes(
        snapshot.read(MOVIES).filter("movie_id = 10040"), read_stored_links(snapshot)
    )
    sparse, dense = (
        space.assemble(encoded_df).select("features", space.decode()).first()
    )
    assert sparse.toArray().tolist() == dense
    assert [space.names[index] for index in sparse.indices[-2:]] == [
        "lang_10040",
        "genre_id_5",
    ]


def test_empty_training_set_yields_only_numeric_features_and_no_vectors(
    spark, tmp_path
):
    make_catalog(spark, tmp_path, movies=[(1, "Unreleased")])
    assert features.feature_vectors(spark, str(tmp_path)).isEmpty()
    assert [
        row.movies
        for row in features.feature_vocabulary(spark, str(tmp_path)).collect()
    ] == [0] * 5


def test_split_holds_out_twenty_percent_regardless_of_order_and_partitioning(spark):
    rows = [
        {"movie_id": key, **TRAINABLE, "popularity": None if key % 2 else 1.0}
        for key in range(501)
    ]
    rows = [
        row | {"vote_average": 1.0 if row["movie_id"] == 3 else None} for row in rows
    ]
    split_rows = collect_sorted_rows(
        samples.train_test_split(frame(spark, MOVIES, rows))
    )
    test_ids = {
        t: [
            key
            for target, key, _, split in split_rows
            if (target, split) == (t, "test")
        ]
        for t in samples.TARGETS
    }
    assert [len(test_ids[target]) for target in samples.TARGETS] == [101, 51, 1]
    assert 200 < numpy.mean(test_ids["revenue"]) < 300
    assert (
        collect_sorted_rows(
            samples.train_test_split(frame(spark, MOVIES, rows[::-1]).repartition(7))
        )
        == split_rows
    )


def test_unknown_target_raises(spark):
    with pytest.raises(ValueError, match="budget"):
        samples.build_training_base(frame(spark, MOVIES, []), ["budget"])


def test_baseline_handles_constant_budgets_and_constant_or_missing_labels(spark):
    rows = [
        {"movie_id": key, **TRAINABLE, "revenue": key * 1e6, "vote_average": None}
        for key in (1, 3)
    ]
    assert collect_sorted_rows(fit_budget_baseline(frame(spark, MOVIES, rows))) == [
        ("popularity", 2, 0.0, 5.0, 0.0, 0.0, None),
        ("revenue", 2, 0.0, 2e6, 1e6, 1e6, 0.0),
        ("vote_average", 0, None, None, None, None, None),
    ]
