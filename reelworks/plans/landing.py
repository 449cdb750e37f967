"""Maintain the response log: quarantine invalid responses, compact the log and profile data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.values import cast_variant_sql
from reelworks.operators.keyed import last_per_key, union_all
from reelworks.parallel import run_parallel
from reelworks.schema import Table
from reelworks.scratch import materialize
from reelworks.sources.catalog import Catalog, Transaction
from reelworks.sources.responses import (
    FETCH_ORDER,
    PAYLOAD_SCHEMAS,
    ParsedResponses,
    Responses,
)

BAD_RESPONSES = Table(
    "bad_responses",
    {
        "seq": "bigint",
        "entity": "string",
        "request_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
        "reason": "string",
    },
    key=("seq",),
)
# Landed files whose invalid responses have been quarantined. A replaced file counts as new.
CHECKED_FILES = Table(
    "checked_files",
    {
        "file_path": "string",
        "file_size": "bigint",
        "file_modification_time": "timestamp",
    },
)


def parse_new_files(responses: Responses, txn: Transaction) -> ParsedResponses:
    """Parse newly landed files and record them in ``CHECKED_FILES``. The caller must quarantine their invalid rows."""
    log = responses.log
    if not responses.whole_files:
        return ParsedResponses.of(log)
    landed_files = log.select(
        *(f"_metadata.{column}" for column in CHECKED_FILES.columns)
    ).distinct()
    if not txn.has(CHECKED_FILES):
        tasks = (
            lambda: ParsedResponses.of(log),
            lambda: txn.append(CHECKED_FILES, landed_files),
        )
        return run_parallel(responses.spark, *tasks)[0]
    new_files = txn.append(
        CHECKED_FILES, landed_files.subtract(txn.read(CHECKED_FILES))
    )
    # A literal list lets Spark prune the other files. It is no larger than the file listing Spark already holds.
    is_new = F.col("_metadata.file_path").isin(
        [row.file_path for row in new_files.collect()]
    )
    return ParsedResponses.of(
        log.filter(is_new), earlier=Responses(log.filter(~is_new))
    )


def append_to_quarantine(responses: Responses, txn: Transaction) -> None:
    """Append invalid responses not already in the quarantine table, within the caller's transaction."""
    txn.create(BAD_RESPONSES)
    txn.append(
        BAD_RESPONSES, responses.bad().join(txn.keys(BAD_RESPONSES), "seq", "left_anti")
    )


def quarantine_bad_responses(responses: Responses, catalog: Catalog) -> DataFrame:
    """Quarantine each invalid response with its rejection reason and return the full quarantine table."""
    with catalog.transaction() as txn:
        append_to_quarantine(responses, txn)
    return catalog.read(BAD_RESPONSES)


def get_current_responses(responses: Responses) -> DataFrame:
    """Return the latest valid response per requested id, with its body and the id's ``good_responses`` count.

    Each task shuffles only one body per id. Distinct responses are counted separately, without their bodies.
    """
    key = ["entity", "request_id"]
    valid_df = responses.without_listings().inspected().filter("reason IS NULL")
    counts = valid_df.groupBy(*key).agg(F.count_distinct("seq").alias("good_responses"))
    return last_per_key(
        valid_df.select(*key, "seq", "fetched_at", "body"), key, FETCH_ORDER
    ).join(counts, key)


def compact_log(responses: Responses, output_path: str) -> DataFrame:
    """Write the current responses to a new path, partitioned by entity, as a log that ``Responses`` can read."""
    compacted = get_current_responses(responses)
    compacted.write.partitionBy("entity").parquet(output_path)
    return (
        responses.spark.read.schema(compacted.schema)
        .parquet(output_path)
        .select(*compacted.columns)
    )


def build_refetch_worklist(responses: Responses) -> DataFrame:
    """Return the ids whose latest fetch failed, with the number of ``failures`` since their last valid response."""
    key = ["entity", "request_id"]
    # In a single pass, deduplicate invalid responses and keep only the latest valid response per id.
    attempts = materialize(
        responses.without_listings()
        .inspected()
        .groupBy(
            *key, F.expr("CASE WHEN reason IS NOT NULL THEN seq END AS failed_seq")
        )
        .agg(F.max(F.struct(*FETCH_ORDER)).alias("attempt"))
    )
    successes = attempts.filter("failed_seq IS NULL").selectExpr(
        *key, "attempt AS success"
    )
    return (
        attempts.filter("failed_seq IS NOT NULL")
        .join(successes, key, "left")
        .filter("success IS NULL OR attempt > success")
        .groupBy(*key)
        .agg(
            F.count("*").alias("failures"),
            F.max("attempt.fetched_at").alias("last_failed_at"),
            F.max("success.fetched_at").alias("last_good_at"),
        )
    )


def profile_field_quality(responses: Responses) -> DataFrame:
    """Count missing, valid and invalid values per numeric or date field in the current movie and person responses."""
    return union_all(
        _profile_entity_fields(responses, entity) for entity in ("movie", "person")
    )


def _profile_entity_fields(responses: Responses, entity: str) -> DataFrame:
    fields = {
        field: dtype
        for field, dtype in PAYLOAD_SCHEMAS[entity].items()
        if dtype in ("int", "double", "date")
    }

    def build_validity_expr(field: str) -> str:
        value = f"payload.{field}"
        is_castable = f"{cast_variant_sql(value, fields[field])} IS NOT NULL"
        return f"CASE WHEN {value} IS NOT NULL AND NOT is_variant_null({value}) THEN {is_castable} END AS {field}"

    def build_counts_expr(field: str) -> str:
        return f"""named_struct('entity', '{entity}', 'field', '{field}', 'responses', count(*),
            'missing', count_if({field} IS NULL), 'valid', count_if({field}), 'invalid', count_if(NOT {field}))"""

    valid_df = (
        responses.only(entity)
        .inspected(dict.fromkeys(fields, "variant"))
        .filter("reason IS NULL")
    )
    checks = valid_df.selectExpr(
        "request_id", *FETCH_ORDER, *map(build_validity_expr, fields)
    )
    current = last_per_key(checks, ["request_id"], FETCH_ORDER)
    return current.selectExpr(
        f"array({', '.join(map(build_counts_expr, fields))}) AS counters"
    ).selectExpr("inline(counters)")
