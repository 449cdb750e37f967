"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelworks.ml.scoring import PREDICTION_RESPONSES, PredictionRequestHandler
from reelworks.sources.catalog import Catalog
from reelworks.streaming.batches import commit_batches


def start_predictions(
    requests: DataFrame,
    handler: PredictionRequestHandler,
    output: Catalog,
    every: str | None = None,
) -> StreamingQuery:
    """Append exactly one row to ``PREDICTION_RESPONSES`` per prediction request, even if it is late or redelivered."""
    output.create(PREDICTION_RESPONSES)
    return commit_batches(
        requests.filter("route = 'predict'"),
        output,
        "predictions",
        handler.answer,
        every=every,
    )
