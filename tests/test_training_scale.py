"""Test the partitioning and concurrency of model training as the catalog grows."""

import time

import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from reelworks.ml import training
from reelworks.queries import models, streams
from reelworks.sources.logs import CALL_LOG, RESPONSE_LOG
from tests.builders import TRAINABLE, Stopped, make_catalog, write_rows


@pytest.fixture
def catalog(spark, tmp_path):
    """Create empty logs and a catalog of 20 trainable movies, 16 of which are in the training split."""
    write_rows(tmp_path / "api_responses.parquet", RESPONSE_LOG, [])
    write_rows(tmp_path / "user_calls.parquet", CALL_LOG, [])
    return make_catalog(
        spark,
        tmp_path,
        movies=[{**TRAINABLE, "movie_id": n} for n in range(20)],
        movie_genres=[(1, 5)],
    )


@pytest.fixture
def counted_as_large(monkeypatch):
    """Patch the target profile to report three million samples."""
    original_profile = training.target_profile
    counts = {"n_samples": F.lit(3_000_000), "train_samples": F.lit(2_400_000)}
    monkeypatch.setattr(
        training,
        "target_profile",
        lambda movies: original_profile(movies).withColumns(counts),
    )


@pytest.fixture
def fits(monkeypatch):
    """Stub ``Estimator.fit`` to record its input's partition and row counts, then raise ``Stopped``."""
    input_sizes = set()

    def fake_fit(_, df):
        input_sizes.add((df.rdd.getNumPartitions(), df.count()))
        raise Stopped

    monkeypatch.setattr(Estimator, "fit", fake_fit)
    return input_sizes


@pytest.fixture
def overlaps(monkeypatch):
    """Record the number of concurrent fits as each one starts on a simulated 12-core cluster.

    Each fit sleeps briefly, then raises ``Stopped``.
    """
    active_fits, concurrency_counts = [], []

    def fake_fit(*_):
        active_fits.append(None)
        concurrency_counts.append(len(active_fits))
        time.sleep(0.5)
        active_fits.pop()
        raise Stopped

    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 12)
    monkeypatch.setattr(Estimator, "fit", fake_fit)
    return concurrency_counts


def test_training_reads_materialized_feature_vectors(spark, catalog):
    samples = training.TrainingSet.prepare(catalog.snapshot()).samples("revenue")
    materialized = spark.read.parquet(*samples.inputFiles())
    assert dict(materialized["movie_id", "features"].collect()) == dict(
        samples["movie_id", "features"].collect()
    )


def test_partition_count_is_at_least_two_and_bounds_rows_per_partition():
    assert [
        training.choose_num_partitions(n_rows)
        for n_rows in (0, 70_000, 70_001, 400_000, 2_400_000)
    ] == [2, 2, 3, 12, 24]
    assert all(
        n_rows / training.choose_num_partitions(n_rows) <= 125_000
        for n_rows in (1_500_000, 1_500_001, 10**7, 10**9)
    )


def test_tuning_repartitions_each_full_fold_by_row_count(
    spark, catalog, counted_as_large, fits
):
    with pytest.raises(Stopped):
        models.tune_forest(spark, catalog.root.location)
    assert fits == {(12, 8)}


@pytest.mark.parametrize(
    "query",
    [
        models.forecast_unstored_movies,
        models.forest_feature_importance,
        models.train_forest,
        models.predict_calls,
        streams.stream_predict_calls,
        models.train_all_models,
        models.verify_forecasts,
        models.weekly_refresh_and_retrain,
        models.prediction_error_by_genre,
        models.score_catalog,
        models.forecast_in_production,
        models.train_boosted,
    ],
)
def test_query_repartitions_full_training_split_by_row_count(
    spark, catalog, counted_as_large, fits, query
):
    with pytest.raises(Stopped):
        query(spark, catalog.root.location)
    assert fits == {(24, 16)}


def test_large_fits_run_sequentially(spark, catalog, counted_as_large, overlaps):
    with pytest.raises(Stopped):
        models.forecast_unstored_movies(spark, catalog.root.location)
    assert overlaps == [1, 1, 1]


def test_large_tuning_run_fits_all_folds_with_bounded_concurrency(
    spark, catalog, counted_as_large, overlaps
):
    with pytest.raises(Stopped):
        models.tune_boosted(spark, catalog.root.location)
    assert len(overlaps) == 6 and max(overlaps) <= 3
