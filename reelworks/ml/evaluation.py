"""Model evaluation: overall metrics, errors by genre and a budget-only linear baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.ml.samples import TARGETS, build_training_base
from reelworks.schema import GENRES, MOVIE_GENRES
from reelworks.sources.catalog import Snapshot
from reelworks.sources.frames import create_local_df

METRICS = ("rmse", "mae", "r2")


def regression_metrics() -> list[Column]:
    """Return ``METRICS`` as aggregates over ``label`` and ``prediction``. ``r2`` is null if the labels are constant."""
    mse_sql = "avg(pow(prediction - label, 2))"
    return [
        F.expr(f"sqrt({mse_sql}) AS rmse"),
        F.expr("avg(abs(prediction - label)) AS mae"),
        F.expr(f"1 - try_divide({mse_sql}, var_pop(label)) AS r2"),
    ]


def fit_budget_baseline(movies: DataFrame) -> DataFrame:
    """Fit a budget-only least-squares baseline for each target and return its coefficients and metrics."""
    samples = build_training_base(movies).filter("label IS NOT NULL")
    slope = F.coalesce(F.regr_slope("label", "budget"), F.lit(0.0))
    coefficients = samples.groupBy("target").agg(
        slope.alias("slope"),
        (F.avg("label") - slope * F.avg("budget")).alias("intercept"),
    )
    # Broadcast the coefficients, which have only one row per target.
    predictions = samples.join(F.broadcast(coefficients), "target").withColumn(
        "prediction", F.expr("intercept + slope * budget")
    )
    metrics = predictions.groupBy("target", "slope", "intercept").agg(
        F.count("*").alias("samples"), *regression_metrics()
    )
    targets = create_local_df(
        movies.sparkSession, [(target,) for target in TARGETS], "target string"
    )
    report = targets.join(metrics, "target", "left").fillna({"samples": 0})
    return report.select("target", "samples", "slope", "intercept", *METRICS)


def errors_by_genre(predictions: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compute test-set RMSE, MAE and bias per target and genre. A movie counts in each of its genres."""
    error = F.when(F.col("split") == "test", F.col("prediction") - F.col("label"))
    return (
        predictions.select("target", "movie_id", "label", error.alias("error"))
        .join(snapshot.read(MOVIE_GENRES).distinct(), "movie_id")
        .groupBy("target", "genre_id")
        .agg(
            F.count("*").alias("movies"),
            F.avg("label").alias("mean_label"),
            F.count("error").alias("test_movies"),
            F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"),
            F.avg(F.abs("error")).alias("mae"),
            F.avg("error").alias("bias"),
        )
        .join(snapshot.read(GENRES), "genre_id", "left")
        .select(
            "target",
            "genre_id",
            "genre_name",
            "movies",
            "mean_label",
            "test_movies",
            "rmse",
            "mae",
            "bias",
        )
    )
