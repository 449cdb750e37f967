"""Queries for training samples and feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.rules import is_trainable
from reelworks.ml import evaluation, samples, scaling, top_ids, training
from reelworks.ml.features import FeatureSpace
from reelworks.plans.refresh import preview_movie_refresh
from reelworks.queries.dataset import Dataset
from reelworks.scratch import new_scratch_path
from reelworks.sources.folder import Folder


def training_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies eligible for training, with all three labels."""
    return samples.build_training_base(Dataset(spark, data_dir).movies)


def training_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat extract: one row per training movie and combination of genre, credit, company and keyword."""
    return samples.build_flat_extract(Dataset(spark, data_dir).tables)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of each target's samples."""
    return samples.train_test_split(Dataset(spark, data_dir).movies)


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of the three labels across the training movies."""
    return samples.target_profile(Dataset(spark, data_dir).movies)


def budget_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for a budget-only linear regression, the baseline that the full models should beat."""
    return evaluation.fit_budget_baseline(Dataset(spark, data_dir).movies)


def top50_link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent genres, keywords, people and companies in the flat extract."""
    dataset = Dataset(spark, data_dir)
    return top_ids.top_link_ids(dataset.movies, dataset.links)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that would enter, leave or change rank in the top-50 lists after a refresh."""
    dataset = Dataset(spark, data_dir)
    return top_ids.rank_drift(
        dataset.movies,
        preview_movie_refresh(dataset.responses, dataset.movies),
        dataset.links,
    )


def top50_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training movie's indicator features for the top-50 genres, keywords, people and companies."""
    feature_space, movies, links = _fit_feature_space(spark, data_dir)
    return feature_space.link_indicators(
        movies.filter(is_trainable()), links
    ).withColumn("value", F.lit(1))


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted scaling and return standardized budget, runtime, year and cyclical month per training movie."""
    movies = Dataset(spark, data_dir).movies
    fitted_scaling = scaling.fit_scaling(movies)
    scaling.save_scaling(
        fitted_scaling, Folder(spark, new_scratch_path(spark, "scaling"))
    )
    return movies.filter(is_trainable()).select(
        "movie_id", *scaling.numeric_features(fitted_scaling)
    )


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered feature names saved for scoring, with the number of training movies that have each."""
    feature_space, movies, links = _fit_feature_space(spark, data_dir)
    return _save_and_reload(spark, feature_space).usage(
        movies.filter(is_trainable()), links
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse training matrix in long format, with one row per movie and present feature."""
    feature_space, movies, links = _fit_feature_space(spark, data_dir)
    return feature_space.long_form(movies.filter(is_trainable()), links)


def feature_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training matrix in wide format, with one column per feature."""
    feature_space, movies, links = _fit_feature_space(spark, data_dir)
    return feature_space.wide_form(movies.filter(is_trainable()), links)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the training set: one single-precision feature vector and three labels per movie."""
    return training.export_training_set(
        Dataset(spark, data_dir).tables, new_scratch_path(spark, "training_set")
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every stored movie for scoring, using the saved vocabulary and the fixed scaling constants."""
    feature_space, movies, links = _fit_feature_space(spark, data_dir)
    return (
        _save_and_reload(spark, feature_space)
        .with_fixed_scaling()
        .long_form(movies, links)
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between the fixed scaling used for scoring and the scaling fitted in training."""
    return scaling.measure_train_serve_skew(Dataset(spark, data_dir).movies)


def _fit_feature_space(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureSpace, DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return (
        FeatureSpace.fit(dataset.movies, dataset.links),
        dataset.movies,
        dataset.links,
    )


def _save_and_reload(spark: SparkSession, feature_space: FeatureSpace) -> FeatureSpace:
    folder = Folder(spark, new_scratch_path(spark, "features"))
    feature_space.save(folder)
    return FeatureSpace.load(folder)
