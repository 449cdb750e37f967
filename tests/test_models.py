"""Tests for the model registry, scoring, tuning and the weekly retraining pipeline."""

import math
from datetime import UTC, date, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector

from reelworks.ml import forecasts, scoring, training
from reelworks.ml.evaluation import errors_by_genre
from reelworks.ml.learners import LEARNERS, MODELS, GBTLearner
from reelworks.ml.registry import ModelNotFoundError, ModelRegistry
from reelworks.plans import serving, weekly
from reelworks.queries import models as model_queries
from reelworks.schema import MOVIES
from reelworks.sources.folder import Folder
from reelworks.sources.frames import create_local_df
from reelworks.sources.lease import AlreadyRunningError, hold_lease
from reelworks.sources.logs import CALL_LOG, stream_log
from reelworks.streaming.predictions import start_predictions
from tests.builders import (
    TRAINABLE,
    Stopped,
    answer,
    make_catalog,
    frame,
    ids,
    make_discover_page,
    build_responses,
    write_rows,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("few_trees")

RELEASED_MOVIES = [
    {
        **TRAINABLE,
        "movie_id": n,
        "title": f"Film {n}",
        "budget": n * 1e6,
        "revenue": n * 3e6,
        "popularity": n / 2,
    }
    for n in range(1, 21)
]
UPCOMING_MOVIE = {"movie_id": 99, "title": "Sequel", "status": "In Production"}


@pytest.fixture
def catalog(spark, tmp_path):
    genres = [(n, 5) for n in range(1, 21, 3)]
    return make_catalog(
        spark,
        tmp_path / "catalog",
        movies=[*RELEASED_MOVIES, UPCOMING_MOVIE],
        movie_genres=genres,
    )


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "registry"))


def test_training_rejects_unknown_models_or_targets_and_insufficient_samples(
    spark, tmp_path, registry
):
    snapshot = make_catalog(spark, tmp_path, movies=RELEASED_MOVIES[:1]).snapshot()
    for models, targets in (
        (["svm"], ["revenue"]),
        (["lr"], ["average"]),
        ([], ["revenue"]),
    ):
        with pytest.raises(ValueError, match="choose from"):
            training.train_models(snapshot, registry, models, targets)
    with pytest.raises(training.InsufficientSamplesError):
        training.train_models(snapshot, registry)
    with pytest.raises(ModelNotFoundError):
        registry.load("lr", "revenue")
    assert [row.available for row in registry.report().collect()] == [False] * 9


def test_reloaded_and_retrained_models_reproduce_predictions(catalog, registry):
    training_set = training.TrainingSet.prepare(catalog.snapshot())
    for trained in training.train_pairs(
        training_set, registry, [(model, "revenue") for model in MODELS]
    ):
        reloaded = registry.load(trained.name, "revenue")
        retrained = training_set.fit(LEARNERS[trained.name], "revenue")
        predictions = [
            collect_sorted_rows(training_set.predictions(model))
            for model in (trained, reloaded, retrained)
        ]
        assert (
            reloaded.space == trained.space
            and predictions[0] == predictions[1] == predictions[2]
        )
    record = registry.latest().filter("model = 'rf'").first()
    assert (
        record.parameters["min_leaf"] == "2"
        and record.feature_names == training_set.space.names
    )
    assert (record.n_samples, record.test_samples, record.target_max) == (20, 4, 6e7)


def test_fit_uses_recorded_partition_count_regardless_of_cluster_size(
    catalog, registry, monkeypatch, configure
):
    def train_and_predict(cores):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", cores)
        configure("spark.sql.shuffle.partitions", str(cores))
        training_set = training.TrainingSet.prepare(catalog.snapshot(), partitions=3)
        assert training_set.samples("revenue").rdd.getNumPartitions() == 3
        return collect_sorted_rows(
            training_set.predictions(
                *training.train_pairs(training_set, registry, [("rf", "revenue")])
            )
        )

    assert train_and_predict(cores=1) == train_and_predict(cores=16)
    assert registry.latest().first().parameters["partitions"] == "3"


def test_boosting_step_scales_residual_correction_by_learning_rate(spark):
    train_df = spark.range(4).selectExpr(
        "array(id % 2, id DIV 2) AS x", "100D * (id % 2) + 2 * (id DIV 2) AS label"
    )
    train_df = train_df.withColumn("features", array_to_vector("x"))
    learner = GBTLearner(
        rounds=2, max_depth=1, learning_rate=0.1, row_share=1.0, feature_share=1.0
    )
    # The first stump splits on the dominant feature, leaving absolute residuals of 1.
    # Without shrinkage, the second stump would remove them entirely.
    predictions = learner.estimator().fit(train_df).transform(train_df).collect()
    assert [abs(row.prediction - row.label) for row in predictions] == pytest.approx(
        [0.9] * 4
    )


def test_holdout_labels_do_not_leak_into_training(spark, catalog, tmp_path):
    original_set = training.TrainingSet.prepare(catalog.snapshot())
    test_ids = {
        row.movie_id
        for row in original_set.samples("popularity").filter("split = 'test'").collect()
    }
    movies = [
        movie | {"popularity": 1e9} if movie["movie_id"] in test_ids else movie
        for movie in RELEASED_MOVIES
    ]
    altered_catalog = catalog.branch(str(tmp_path / "altered"))
    with altered_catalog.transaction() as txn:
        txn.replace(MOVIES, frame(spark, MOVIES, movies))
    models = [
        training_set.fit(LEARNERS["xgb"], "popularity")
        for training_set in (original_set, training.TrainingSet.prepare(txn))
    ]
    assert collect_sorted_rows(
        original_set.predictions(models[0])
    ) == collect_sorted_rows(original_set.predictions(models[1]))


def test_registry_replaces_previous_model_only_on_successful_save(
    catalog, registry, monkeypatch
):
    def fail_publish(*_):
        raise Stopped

    training_set = training.TrainingSet.prepare(catalog.snapshot())
    (model,) = training.train_pairs(training_set, registry, [("lr", "vote_average")])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish_text", fail_publish)
        registry.save(model, {"n_samples": 1})
    assert (
        registry.load("lr", "vote_average").space == model.space
        and registry.history().count() == 1
    )

    registry.save(model, {"n_samples": 2})

    today = datetime.now(UTC).date()
    assert collect_sorted_rows(registry.report().filter("available")) == [
        ("lr", "vote_average", True, 2, 0.0, 0.0, 0.0, today)
    ]


def test_scoring_trains_missing_models_once_and_overwrites_table_on_rerun(
    catalog, registry
):
    first_run = collect_sorted_rows(scoring.score_catalog(catalog, registry))
    scoring.score_catalog(catalog, registry)
    assert (
        collect_sorted_rows(catalog.read(scoring.PREDICTIONS)) == first_run
        and registry.history().count() == 3
    )
    assert len(first_run) == 63 and all(math.isfinite(row[-1]) for row in first_run)

    upcoming_predictions = [
        (target, prediction)
        for movie_id, target, _, _, prediction in first_run
        if movie_id == 99
    ]
    snapshot = catalog.snapshot()
    for forecast_df in (
        scoring.forecast_in_production(snapshot, registry),
        scoring.forecast_title(snapshot, registry, "QUEL"),
    ):
        assert (
            collect_sorted_rows(
                forecast_df.filter("budget_text = '$0'").select("target", "prediction")
            )
            == upcoming_predictions
        )


def test_fitted_scaling_recovers_linear_label(catalog, registry):
    scored = (
        scoring.score_catalog(catalog, registry, "lr", ["revenue"], "fitted")
        .filter("is_training")
        .collect()
    )
    assert [row.prediction for row in scored] == pytest.approx(
        [row.actual for row in scored], rel=1e-4
    )


def test_new_and_stored_movies_with_same_features_get_same_forecast(
    spark, catalog, registry, tmp_path
):
    equivalent_movie = {
        "title": "Twin",
        "budget": 4e6,
        "release_date": "2015-06-01",
        "revenue": 1,
        "genres": ids(5, 5, 6),
    }
    response_rows = [
        make_discover_page(1, date(2026, 1, 1), 4, 200, 201, 202),
        answer(2, "movie", 200, equivalent_movie),
    ]
    response_rows += [
        answer(3, "movie", 201, {"budget": 6e4}),
        answer(4, "movie", 202, {"budget": 1}),
    ]
    snapshot = catalog.snapshot()
    new_df = forecasts.forecast_new_movies(
        build_responses(spark, response_rows),
        snapshot,
        registry,
        str(tmp_path / "forecasts"),
    )
    stored_df = forecasts.forecast_records(
        serving.build_movie_records(snapshot).filter("movie_id = 4"), snapshot, registry
    )
    assert dict(new_df.select("movie_id", "indicators").collect()) == {
        200: ["genre_id_5"],
        201: [],
    }
    columns = ["target", "prediction"]
    assert collect_sorted_rows(
        new_df.filter("movie_id = 200").select(*columns)
    ) == collect_sorted_rows(stored_df.select(*columns))
    assert new_df.count() == 6 and catalog.snapshot().version == snapshot.version


def test_forecasts_from_stored_features_are_evaluated_against_fetched_actuals(
    spark, catalog, registry, tmp_path
):
    released_movie = {
        **TRAINABLE,
        "release_date": "2026-02-01",
        "budget": 9e9,
        "vote_average": None,
    }
    responses = build_responses(
        spark,
        [answer(1, "movie", 99, released_movie), answer(2, "movie", 1, released_movie)],
    )
    errors = forecasts.evaluate_forecasts(
        responses, catalog.snapshot(), registry, str(tmp_path / "checked")
    ).collect()
    expected = {
        (99, model, target, released_movie[target])
        for model in MODELS
        for target in ("revenue", "popularity")
    }
    assert {
        (row.movie_id, row.model, row.target, row.actual) for row in errors
    } == expected
    lr_forecasts = scoring.forecast_in_production(catalog.snapshot(), registry, "lr")
    predictions_by_target = dict(lr_forecasts.select("target", "prediction").collect())
    assert all(
        row.error == predictions_by_target[row.target] - row.actual
        for row in errors
        if row.model == "lr"
    )
    scores = spark.read.parquet(str(tmp_path / "checked" / "scores")).filter(
        "test_rmse IS NOT NULL"
    )
    assert collect_sorted_rows(
        scores.filter("movies > 0").select("model", "target", "mae")
    ) == sorted((row.model, row.target, abs(row.error)) for row in errors)


def test_errors_by_genre_uses_test_split_and_counts_movie_in_each_genre(
    spark, tmp_path
):
    catalog = make_catalog(
        spark,
        tmp_path,
        genres=[(5, "Drama")],
        movie_genres=[(1, 5), (2, 5), (3, 5), (3, 6)],
    )
    rows = [
        ("revenue", 1, 10.0, "test", 17.0),
        ("revenue", 2, 20.0, "test", 19.0),
        ("revenue", 3, 60.0, "train", 0.0),
    ]
    schema = (
        "target string, movie_id bigint, label double, split string, prediction double"
    )
    predictions = create_local_df(spark, rows, schema)
    assert collect_sorted_rows(errors_by_genre(predictions, catalog.snapshot())) == [
        ("revenue", 5, "Drama", 3, 30.0, 2, 5.0, 4.0, 3.0),
        ("revenue", 6, None, 1, 60.0, 0, None, None, None),
    ]


def test_genre_error_query_evaluates_boosted_model_predictions(spark, catalog):
    predictions = model_queries.train_boosted(spark, catalog.root.location).filter(
        "target = 'revenue' AND movie_id % 3 = 1"
    )
    expected = predictions.selectExpr(
        "count(*)", "avg(label)", "avg(if(split = 'test', prediction - label, NULL))"
    ).first()
    report = (
        model_queries.prediction_error_by_genre(spark, catalog.root.location)
        .filter("target = 'revenue'")
        .first()
    )
    assert (report.movies, report.mean_label, report.bias) == pytest.approx(
        tuple(expected)
    )


def test_batch_and_restarted_stream_return_same_deduplicated_responses(
    spark, catalog, registry, tmp_path
):
    # The prediction requests are synthetic.
    request_params = [
        ("FILM 1", "revenue", None),
        ("", "revenue", "xgb"),
        ("sequel", "popularity", "lr"),
    ]
    request_params += [
        (None, "revenue", "lr"),
        ("film", None, "lr"),
        ("nothing", "gross", "lr"),
    ]
    request_params += [("film", "gross", "lr"), ("film", "revenue", "LR")]
    requests = [
        (key, None, "predict", *params) for key, params in enumerate(request_params)
    ] + [(99, None, "search", "film")]
    stream_catalog = catalog.branch(str(tmp_path / "streamed"))

    responses = collect_sorted_rows(
        scoring.answer_calls(frame(spark, CALL_LOG, requests * 2), catalog, registry)
    )

    assert [row[1] for row in responses] == [
        *["ok"] * 3,
        "invalid",
        "invalid",
        "not_found",
        "no_model",
        "no_model",
    ]
    assert responses[0][1:] == responses[1][1:]
    assert responses[2][2:9] == (
        99,
        "Sequel",
        0.0,
        "N/A",
        date(1900, 1, 1),
        "popularity",
        "lr",
    )
    assert all({*row[2:7], row[9]} == {None} for row in responses[3:])

    handler = scoring.PredictionRequestHandler(stream_catalog.snapshot(), registry)
    for name, rows in (("first", requests[3:]), ("late and repeated", requests[:5])):
        write_rows(tmp_path / "calls" / f"{name}.parquet", CALL_LOG, rows)
        start_predictions(
            stream_log(spark, CALL_LOG, str(tmp_path / "calls")),
            handler,
            stream_catalog,
        ).awaitTermination()
    assert (
        collect_sorted_rows(stream_catalog.read(scoring.PREDICTION_RESPONSES))
        == responses
    )


def test_weekly_pipeline_retries_refresh_twice_then_fails_without_training(
    spark, catalog, registry, monkeypatch
):
    attempts = []

    def fail_refresh(*_, **__):
        attempts.append("refresh")
        raise Stopped

    monkeypatch.setattr(weekly, "refresh_catalog", fail_refresh)
    with pytest.raises(Stopped):
        weekly.refresh_and_retrain(
            build_responses(spark, []), catalog, registry, retry_delay_seconds=0
        )
    assert len(attempts) == 3 and not registry.pairs()


def test_weekly_pipeline_rejects_concurrent_runs(spark, catalog, registry):
    with hold_lease(catalog.root.child("weekly/leases")), pytest.raises(
        AlreadyRunningError
    ):
        weekly.refresh_and_retrain(build_responses(spark, []), catalog, registry)


@pytest.mark.parametrize("stalls_in", ["refresh_catalog", "train_pairs"])
def test_weekly_pipeline_does_not_commit_after_losing_lease(
    spark, catalog, registry, monkeypatch, stalls_in
):
    leases = catalog.root.child("weekly/leases")
    original_step = getattr(weekly, stalls_in)

    def run_after_lease_takeover(*args, **kwargs):
        leases.publish_text(f"{int(leases.names()[-1]) + 1:09d}", "inf")
        return original_step(*args, **kwargs)

    monkeypatch.setattr(weekly, stalls_in, run_after_lease_takeover)
    with pytest.raises(AlreadyRunningError):
        weekly.refresh_and_retrain(
            build_responses(spark, [answer(1, "movie", 1, {})]), catalog, registry
        )
    assert (
        catalog.snapshot().version == (stalls_in == "train_pairs")
        and not registry.pairs()
    )


def test_weekly_pipeline_resumes_only_incomplete_runs_even_in_later_week(
    spark, catalog, registry, monkeypatch
):
    stages = []

    def fake_train_pairs(_, __, pairs):
        stages.append(pairs[0][0])
        if stages == ["refresh", "lr", "rf"]:
            raise Stopped

    monkeypatch.setattr(
        weekly, "refresh_catalog", lambda *_, **__: stages.append("refresh")
    )
    monkeypatch.setattr(weekly, "train_pairs", fake_train_pairs)
    monkeypatch.setattr(weekly.TrainingSet, "prepare", lambda *_: None)
    with pytest.raises(Stopped):
        weekly.refresh_and_retrain(build_responses(spark, []), catalog, registry)
    monkeypatch.setattr(
        weekly,
        "datetime",
        SimpleNamespace(now=lambda tz: datetime.now(tz) + timedelta(weeks=1)),
    )
    for _ in range(2):
        weekly.refresh_and_retrain(build_responses(spark, []), catalog, registry)
    assert stages[3:] == ["rf", "xgb", *weekly.STAGES]


def test_weekly_pipeline_resumes_from_failed_stage(
    spark, catalog, registry, monkeypatch
):
    def fail_on_random_forest(training_set, registry, pairs):
        if pairs[0][0] == "rf":
            raise Stopped
        return training.train_pairs(training_set, registry, pairs)

    null_revenue_responses = build_responses(spark, [answer(1, "movie", 1, {})])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(weekly, "train_pairs", fail_on_random_forest)
        weekly.refresh_and_retrain(null_revenue_responses, catalog, registry, "week")
    version = catalog.snapshot().version

    records = (
        weekly.refresh_and_retrain(null_revenue_responses, catalog, registry, "week")
        .orderBy("trained_at")
        .collect()
    )

    assert [record.model for record in records] == ["lr"] * 3 + ["rf"] * 3 + ["xgb"] * 3
    assert {record.n_samples for record in records} == {19}
    assert catalog.snapshot().version == version and registry.history().count() == 9
