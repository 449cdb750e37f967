"""Build slowly changing dimension (SCD Type 2) history from repeated readings of an entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.scratch import materialize


def build_scd2_history(
    readings: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key and run of consecutive equal ``tracked_cols`` values, using null-safe equality.

    The output columns are the key, ``version`` (starting at 1), the tracked columns, ``valid_from``, ``valid_to`` (null
    for the current version) and the number of ``readings``.

    Readings may be heavily skewed towards one key, so no window covers all rows of a key. Runs are computed per hour,
    then merged across hours using a per-key window over one summary row per hour.
    """
    runs = materialize(
        _compute_hourly_runs(readings, key, time_col, tiebreak_col, tracked_cols)
    )
    runs_with_offsets = runs.join(_compute_version_offsets(runs, key), [key, "hour"])
    # Each run contributes to its own version and gives an upper bound for the previous version's valid_to.
    contributions = runs_with_offsets.selectExpr(
        key,
        """stack(2, offset + run,     state, valid_from, NULL,       readings,
                    offset + run - 1, NULL,  NULL,       valid_from, 0L)
           AS (version, state, valid_from, valid_to, readings)""",
    )
    versions = (
        contributions.filter("version > 0")
        .groupBy(key, "version")
        .agg(
            F.any_value("state", True).alias("state"),
            F.min("valid_from").alias("valid_from"),
            F.min("valid_to").alias("valid_to"),
            F.sum("readings").alias("readings"),
        )
    )
    return versions.select(
        key, "version", "state.*", "valid_from", "valid_to", "readings"
    )


def _compute_hourly_runs(
    readings: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    hour = F.unix_date(F.col(time_col).cast("date")) * 24 + F.hour(time_col)
    hour_window = Window.partitionBy(key, "hour").orderBy(time_col, tiebreak_col)
    return (
        readings.select(
            key,
            time_col,
            tiebreak_col,
            hour.alias("hour"),
            F.struct(*tracked_cols).alias("state"),
        )
        .withColumn(
            "starts_run", ~F.lag("state").over(hour_window).eqNullSafe(F.col("state"))
        )
        .withColumn("run", F.count_if("starts_run").over(hour_window))
        .groupBy(key, "hour", "run", "state")
        .agg(F.min(time_col).alias("valid_from"), F.count("*").alias("readings"))
    )


def _compute_version_offsets(runs: DataFrame, key: str) -> DataFrame:
    """Compute the ``offset`` per key and hour that converts an hourly run number to a version number."""
    hourly_summary = runs.groupBy(key, "hour").agg(
        F.count("*").alias("runs"),
        F.min_by("state", "run").alias("opening"),
        F.max_by("state", "run").alias("closing"),
    )
    key_window = Window.partitionBy(key).orderBy("hour")
    continues_previous = (
        F.lag("closing").over(key_window).eqNullSafe(F.col("opening")).cast("int")
    )
    hourly_summary = hourly_summary.withColumn(
        "new_versions", F.col("runs") - continues_previous
    )
    return hourly_summary.select(
        key,
        "hour",
        (F.sum("new_versions").over(key_window) - F.col("runs")).alias("offset"),
    )
