"""Scheduler entry point for the weekly pipeline: refresh the catalog, then retrain every model."""

from __future__ import annotations

import logging
import time
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame

from reelworks.ml.learners import MODELS
from reelworks.ml.registry import ModelRegistry
from reelworks.ml.samples import TARGETS
from reelworks.ml.training import TrainingSet, train_pairs
from reelworks.plans.refresh import refresh_catalog
from reelworks.scratch import scratch_scope
from reelworks.sources.catalog import Catalog
from reelworks.sources.folder import Folder
from reelworks.sources.lease import AlreadyRunningError, hold_lease
from reelworks.sources.responses import Responses

logger = logging.getLogger(__name__)

STAGES = ("refresh", *MODELS)

# Maximum number of retries for a failed refresh, and the delay before each retry.
REFRESH_RETRIES = 2
RETRY_DELAY_SECONDS = 120


def refresh_and_retrain(
    responses: Responses,
    catalog: Catalog,
    registry: ModelRegistry,
    run_id: str | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    partitions: int | None = None,
) -> DataFrame:
    """Run the refresh, lr, rf and xgb stages in order, and return the registry's latest records.

    Completed stages are checkpointed under ``run_id``, so a restarted run resumes from its first incomplete stage.
    Without a ``run_id``, the last run is resumed if it is incomplete, regardless of age; otherwise a new run starts.

    A lease allows only one run per catalog at a time. A run that loses its lease stops before its next stage or commit.
    """
    spark = catalog.spark
    weekly_dir = catalog.root.child("weekly")
    with hold_lease(weekly_dir.child("leases")) as renew_lease, scratch_scope(spark):
        catalog = Catalog(spark, catalog.root.location, before_commit=renew_lease)
        registry = ModelRegistry(spark, registry.location, before_commit=renew_lease)
        run_dir = (
            weekly_dir.child(f"runs/{run_id}")
            if run_id
            else _resolve_run_folder(weekly_dir.child("scheduled"))
        )
        get_training_set = cache(
            lambda: TrainingSet.prepare(catalog.snapshot(), partitions)
        )
        for stage in STAGES:
            if run_dir.exists(stage):
                logger.info("stage %s was finished by an earlier attempt", stage)
                continue
            if stage == "refresh":
                _refresh_with_retries(responses, catalog, retry_delay_seconds)
            else:
                train_pairs(
                    get_training_set(),
                    registry,
                    [(stage, target) for target in TARGETS],
                )
            renew_lease()
            run_dir.publish_text(stage, datetime.now(UTC).isoformat())
    return registry.latest()


def _resolve_run_folder(runs_dir: Folder) -> Folder:
    last_run_number = max(map(int, runs_dir.names()), default=1)
    is_complete = runs_dir.child(f"{last_run_number:06d}").exists(STAGES[-1])
    return runs_dir.child(f"{last_run_number + is_complete:06d}")


def _refresh_with_retries(
    responses: Responses, catalog: Catalog, delay_seconds: float
) -> None:
    for retries_left in range(REFRESH_RETRIES, -1, -1):
        try:
            refresh_catalog(responses, catalog, genres=True, movies=True, people=True)
            return
        except Exception as error:
            if not retries_left or isinstance(error, AlreadyRunningError):
                raise
            logger.exception(
                "the refresh failed; trying again in %.0f seconds", delay_seconds
            )
            time.sleep(delay_seconds)
