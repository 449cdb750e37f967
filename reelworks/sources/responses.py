"""Movie API responses, parsed from the response log with an explicit schema per entity.

A response is *valid* if its body is one complete JSON object in which ``success`` is not false, and it has a request
id (except for listings). The *current* response for an id is its latest valid one by ``fetched_at``, then ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.values import JsonType, finite_or_null_sql, cast_string_sql
from reelworks.operators.json_objects import parse_json_object_sql, with_json_object
from reelworks.operators.keyed import last_per_key
from reelworks.schema import MOVIES
from reelworks.scratch import fits_broadcast, materialize
from reelworks.sources.logs import RESPONSE_LOG, read_log

_IDS = {"id": "bigint"}

# The body fields that the jobs read, by entity.
PAYLOAD_SCHEMAS: dict[str, dict[str, JsonType]] = {
    "genre_list": {"genres": {"id": "bigint", "name": "string"}},
    "discover": {"total_pages": "bigint", "results": _IDS},
    "movie": {
        **{column: MOVIES.columns[column] for column in MOVIES.value_columns},
        "genres": _IDS,
        "production_companies": _IDS,
    },
    "credits": {
        "cast": {"id": "bigint", "order": "bigint"},
        "crew": {"id": "bigint", "job": "string"},
    },
    "movie_keywords": {"keywords": _IDS},
    "person": {
        "gender": "int",
        "name": "string",
        "popularity": "double",
        "birthday": "date",
        "deathday": "date",
        "place_of_birth": "string",
    },
    "company": {"name": "string", "origin_country": "string"},
    "keyword": {"name": "string"},
}

# Entities that return a list of results and therefore have no request_id.
LISTINGS = ("genre_list", "discover")

FETCH_ORDER = ("fetched_at", "seq")

_QUARANTINE_COLUMNS = ("seq", "entity", "request_id", "fetched_at", "body", "reason")

_REJECTION_REASON_SQL = rf"""
    CASE
        WHEN body IS NULL OR body NOT RLIKE r'[^ \t\r\n]' THEN 'empty'
        WHEN payload IS NULL THEN 'malformed'
        WHEN NOT payload.success THEN 'error'
        WHEN request_id IS NULL AND entity NOT IN {LISTINGS} THEN 'no_id'
    END
"""


class Responses:
    """Views of a response log. All except ``current`` and ``bad`` are stateless, so they also work on a stream."""

    def __init__(self, log_df: DataFrame, whole_files: bool = False):
        """Set ``whole_files`` only if ``log_df`` is a direct, unfiltered file scan."""
        self.log = log_df
        self.whole_files = whole_files
        self.spark = log_df.sparkSession

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, file_format: str = "parquet"
    ) -> Responses:
        return cls(
            read_log(spark, RESPONSE_LOG, location, file_format), whole_files=True
        )

    def only(self, *entities: str) -> Responses:
        return self._filtered(lambda df: df.filter(F.col("entity").isin(*entities)))

    def without_listings(self) -> Responses:
        """Return only the responses to single-id requests."""
        return self._filtered(
            lambda df: df.filter(f"entity NOT IN {LISTINGS} AND request_id IS NOT NULL")
        )

    def narrowed_to(self, ids_df: DataFrame) -> Responses:
        """Prefilter by the request ids in a materialized single-column DataFrame to avoid unnecessary parsing.

        The filter applies only if the ids are small enough to broadcast, because shuffling raw bodies costs more than
        parsing them. Callers must therefore still join with the ids afterwards.
        """
        if not fits_broadcast(ids_df):
            return self
        return self._filtered(
            lambda df: df.join(
                F.broadcast(ids_df.toDF("request_id")), "request_id", "left_semi"
            )
        )

    def inspected(self, fields: Mapping[str, JsonType] | None = None) -> DataFrame:
        """Return the log with the given body fields parsed into ``payload`` and a rejection ``reason`` (null if valid)."""
        parsed_df = with_json_object(
            self.log, "body", {"success": "boolean", **(fields or {})}, "payload"
        )
        return parsed_df.withColumn("reason", F.expr(_REJECTION_REASON_SQL))

    def bad(self) -> DataFrame:
        """Return deduplicated invalid responses with their ``reason``: 'empty', 'malformed', 'error' or 'no_id'."""
        return (
            self.inspected()
            .filter("reason IS NOT NULL")
            .select(*_QUARANTINE_COLUMNS)
            .distinct()
        )

    def good(self, entity: str, *fields: str) -> DataFrame:
        """Return an entity's valid responses, including duplicates, with typed ``fields`` in place of the body."""
        return _select_valid_rows(
            self.only(entity).inspected(_json_types(entity, fields)), entity, fields
        )

    def current(self, entity: str, *fields: str) -> DataFrame:
        """Return ``request_id`` and ``fields`` from each id's latest valid response. Other fields are not shuffled."""
        valid_df = self.good(entity, *fields).select(
            "request_id", *FETCH_ORDER, *fields
        )
        return last_per_key(valid_df, ["request_id"], FETCH_ORDER).drop(*FETCH_ORDER)

    def _filtered(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Responses:
        return Responses(filter_fn(self.log))


class ParsedResponses(Responses):
    """Responses parsed in a single pass and materialized, for jobs that need both valid and invalid rows."""

    def __init__(
        self, log_df: DataFrame, parsed_df: DataFrame, earlier: Responses | None
    ):
        super().__init__(log_df)
        self._parsed = parsed_df
        self._earlier = earlier

    @classmethod
    def of(cls, log_df: DataFrame, earlier: Responses | None = None) -> ParsedResponses:
        """Parse ``log_df``. Valid responses from ``earlier`` are also included, but are parsed lazily."""
        combined_df = log_df.unionByName(earlier.log) if earlier else log_df
        # A log with fewer partitions than cores is cheap to repartition and would otherwise leave most cores idle.
        parallelism = log_df.sparkSession.sparkContext.defaultParallelism
        partitioned_df = (
            log_df
            if log_df.rdd.getNumPartitions() >= parallelism
            else log_df.repartition(parallelism, "seq")
        )
        return cls(combined_df, materialize(parse_bodies(partitioned_df)), earlier)

    def bad(self) -> DataFrame:
        return (
            self._parsed.filter("reason IS NOT NULL")
            .select(*_QUARANTINE_COLUMNS)
            .distinct()
        )

    def good(self, entity: str, *fields: str) -> DataFrame:
        entity_df = (
            self._parsed.filter(F.col("entity") == entity)
            .withColumn("payload", F.col(entity))
            .drop(*PAYLOAD_SCHEMAS)
        )
        valid_df = _select_valid_rows(entity_df, entity, fields)
        return (
            valid_df.unionByName(self._earlier.good(entity, *fields))
            if self._earlier
            else valid_df
        )

    def _filtered(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Responses:
        return ParsedResponses(
            filter_fn(self.log),
            filter_fn(self._parsed),
            self._earlier and self._earlier._filtered(filter_fn),
        )


def parse_bodies(log_df: DataFrame) -> DataFrame:
    """Add ``reason`` and one struct column per entity, set only for that entity's rows. Only invalid rows keep ``body``."""
    schemas = {
        entity: {"success": "boolean", **_json_types(entity, fields)}
        for entity, fields in PAYLOAD_SCHEMAS.items()
    }
    struct_exprs = (
        f"if(entity = '{name}', {parse_json_object_sql('body', schemas[name])}, NULL) AS {name}"
        for name in PAYLOAD_SCHEMAS
    )
    parsed_df = log_df.selectExpr("*", *struct_exprs)
    when_clauses = " ".join(
        f"WHEN '{entity}' THEN nvl2({entity}, struct({entity}.success), NULL)"
        for entity in PAYLOAD_SCHEMAS
    )
    payload = F.expr(
        f"CASE entity {when_clauses} ELSE {parse_json_object_sql('body', {'success': 'boolean'})} END"
    )
    validated_df = (
        parsed_df.withColumn("payload", payload)
        .withColumn("reason", F.expr(_REJECTION_REASON_SQL))
        .drop("payload")
    )
    return validated_df.withColumn("body", F.expr("nvl2(reason, body, NULL)"))


def _json_types(entity: str, fields: Iterable[str]) -> dict[str, JsonType]:
    return {
        field: (
            "string"
            if PAYLOAD_SCHEMAS[entity][field] == "date"
            else PAYLOAD_SCHEMAS[entity][field]
        )
        for field in fields
    }


def _select_valid_rows(
    validated_df: DataFrame, entity: str, fields: Iterable[str]
) -> DataFrame:
    field_exprs = (
        f"{_clean_value_sql(f'payload.`{field}`', PAYLOAD_SCHEMAS[entity][field])} AS `{field}`"
        for field in fields
    )
    return validated_df.filter("reason IS NULL").selectExpr(
        "* EXCEPT (body, payload, reason)", *field_exprs
    )


def _clean_value_sql(expr: str, target_type: JsonType) -> str:
    """Build SQL that keeps only valid dates, finite numbers and array entries with an id. Null arrays become empty."""
    if isinstance(target_type, Mapping):
        return f"coalesce(filter({expr}, entry -> entry.id IS NOT NULL), array())"
    if target_type == "date":
        return cast_string_sql(expr, target_type)
    return finite_or_null_sql(expr) if target_type == "double" else expr
