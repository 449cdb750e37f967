"""Numeric features: scaled budget, runtime and release year, and a cyclical encoding of the release month."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.rules import is_trainable
from reelworks.sources.folder import Folder


class ScaleParams(NamedTuple):
    centre: float
    spread: float


Scaling = Mapping[str, ScaleParams]

NUMERIC_FEATURES = ("budget", "runtime", "year", "month_sin", "month_cos")

# Default scaling parameters for scoring, used unless the caller requests the ones fitted in training.
FIXED_SCALING: Scaling = {
    "budget": ScaleParams(50_000_000, 100_000_000),
    "runtime": ScaleParams(110, 20),
    "year": ScaleParams(2010, 10),
}

_RAW_FEATURE_EXPRS = {
    "budget": "budget",
    "runtime": "runtime",
    "year": "year(release_date)",
}
_FILE_NAME = "scaling.json"


def fit_scaling(movies: DataFrame) -> Scaling:
    """Compute each scaled feature's mean and population stddev over the training movies. A zero or null stddev becomes 1."""
    agg_exprs = (
        f"struct(avg({expr}), stddev_pop({expr})) AS {name}"
        for name, expr in _RAW_FEATURE_EXPRS.items()
    )
    stats = movies.filter(is_trainable()).selectExpr(*agg_exprs).first().asDict()
    return {
        name: ScaleParams(mean or 0.0, stddev or 1.0)
        for name, (mean, stddev) in stats.items()
    }


def save_scaling(scaling: Scaling, folder: Folder) -> None:
    folder.publish_text(
        _FILE_NAME,
        json.dumps(
            {name: params._asdict() for name, params in scaling.items()}, indent=2
        ),
    )


def load_scaling(folder: Folder) -> Scaling:
    return {
        name: ScaleParams(**params)
        for name, params in json.loads(folder.read_text(_FILE_NAME)).items()
    }


def numeric_features(scaling: Scaling) -> list[Column]:
    """Build the ``NUMERIC_FEATURES`` columns for a movie row. Null features default to 0."""
    angle = "2 * pi() * month(release_date) / 12"
    feature_exprs = {
        name: _scaled_feature_sql(name, scaling) for name in _RAW_FEATURE_EXPRS
    }
    feature_exprs |= {
        "month_sin": f"round(sin({angle}), 9)",
        "month_cos": f"round(cos({angle}), 9)",
    }
    return [
        F.expr(f"coalesce({feature_exprs[name]}, 0D) AS {name}")
        for name in NUMERIC_FEATURES
    ]


def measure_train_serve_skew(movies: DataFrame) -> DataFrame:
    """Measure each scaled feature's absolute difference between fitted and fixed scaling over the training movies."""
    fitted_scaling = fit_scaling(movies)

    def build_stats_sql(name: str, expr: str) -> str:
        abs_diff = f"abs({_scaled_feature_sql(name, fitted_scaling)} - {_scaled_feature_sql(name, FIXED_SCALING)})"
        return f"""named_struct('feature', '{name}', 'movies', count({expr}), 'fitted_mean', avg({expr}),
            'fitted_std', stddev_pop({expr}), 'mean_gap', avg({abs_diff}), 'max_gap', max({abs_diff}))"""

    report_sql = ", ".join(
        build_stats_sql(name, expr) for name, expr in _RAW_FEATURE_EXPRS.items()
    )
    return (
        movies.filter(is_trainable())
        .selectExpr(f"array({report_sql}) AS report")
        .selectExpr("inline(report)")
    )


def _scaled_feature_sql(name: str, scaling: Scaling) -> str:
    centre, scale = scaling[name]
    return f"({_RAW_FEATURE_EXPRS[name]} - double('{centre}')) / double('{scale}')"
