"""Report existing and potential violations of the catalog's key and unique name constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.text import format_key
from reelworks.operators.keyed import first_per_key, union_all
from reelworks.plans.extract import extract_current_rows
from reelworks.plans.tables import read_with_roles, seed_roles
from reelworks.schema import KEYWORDS, LINK_TABLES, PARENT_TABLES, ROLES, TABLES, Table
from reelworks.scratch import materialize_lookup, materialize
from reelworks.sources.catalog import Snapshot
from reelworks.sources.csv_files import RECORD_ORDER, CsvSource
from reelworks.sources.responses import Responses


def find_csv_orphans(source: CsvSource) -> DataFrame:
    """Return one row per link record and foreign key with no match in the parent dataset."""
    parents = [(table, source.keys(table)) for table in PARENT_TABLES] + [
        (ROLES, seed_roles(source.spark))
    ]
    parent_keys = union_all(
        df.selectExpr(
            f"'{table.id_column}' AS column_name", f"{table.id_column} AS missing_id"
        )
        for table, df in parents
    )
    foreign_keys = union_all(
        source.well_formed(table)
        .withColumn("file_name", F.lit(table.name))
        .unpivot(
            [*RECORD_ORDER, "file_name"], list(table.key), "column_name", "missing_id"
        )
        for table in LINK_TABLES
    )
    orphans = foreign_keys.join(
        materialize_lookup(parent_keys.distinct()),
        ["column_name", "missing_id"],
        "left_anti",
    )
    return orphans.select(*RECORD_ORDER, "column_name", "file_name", "missing_id")


def find_stored_orphans(snapshot: Snapshot) -> DataFrame:
    """Return one row per stored link and foreign key with no match in the parent table."""

    def find_orphans(table: Table, parent: Table) -> DataFrame:
        orphans = snapshot.read(table).join(
            read_with_roles(snapshot, parent), parent.id_column, "left_anti"
        )
        report = orphans.select(
            F.lit(table.name),
            format_key(table.key),
            F.lit(parent.id_column),
            parent.id_column,
        )
        return report.toDF("table_name", "row_key", "column_name", "missing_id")

    return union_all(
        find_orphans(table, parent) for table in LINK_TABLES for parent in table.parents
    )


def find_csv_duplicates(source: CsvSource) -> DataFrame:
    """Find duplicate keys (rule 'primary_key') and unique names shared by multiple ids (rule 'unique_name').

    ``variants`` counts the distinct rows for a duplicate key, or the distinct ids for a duplicate name.
    """

    def stack_constraint_values(table: Table) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0, so equal numbers serialize identically.
        values = [
            f"{name} + 0" if sql_type == "double" else name
            for name, sql_type in table.columns.items()
        ]
        rule_cols = [
            F.lit("primary_key"),
            format_key(table.key),
            F.expr(f"to_json(struct({', '.join(values)}))"),
        ]
        if table.unique_name:
            rule_cols += [
                F.lit("unique_name"),
                F.col(table.unique_name),
                format_key(table.key),
            ]
        stack_expr = F.stack(F.lit(len(rule_cols) // 3), *rule_cols).alias(
            "rule", "value", "variant"
        )
        return source.well_formed(table).select(
            F.lit(table.name).alias("file_name"), stack_expr, *RECORD_ORDER
        )

    group_cols = ["file_name", "rule", "value"]
    return (
        union_all(map(stack_constraint_values, TABLES))
        .filter("value IS NOT NULL")
        .groupBy(*group_cols, "variant")
        .agg(
            F.count("*").alias("records"), F.min(F.struct(*RECORD_ORDER)).alias("first")
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("variants"),
            F.min("first").alias("first"),
        )
        .filter("if(rule = 'primary_key', records, variants) > 1")
        .selectExpr(
            *group_cols,
            "records",
            "variants",
            "first.source",
            "first.record_no AS first_record_no",
        )
    )


def reconcile(source: CsvSource, stored: DataFrame, table: Table) -> DataFrame:
    """Classify each key as 'csv_only', 'table_only', 'same' or 'different', and list the columns that differ.

    Uses the first CSV record per key. Empty strings are treated as null because CSV cannot distinguish the two.
    """
    key = list(table.key)
    columns = table.value_columns
    normalized_cols = (
        f"nullif({name}, '') AS {name}" if table.columns[name] == "string" else name
        for name in columns
    )
    table_df = stored.selectExpr(
        *key, f"struct({', '.join(normalized_cols)}) AS stored"
    )
    csv_df = first_per_key(source.well_formed(table), key, RECORD_ORDER).select(
        *key, F.struct(*columns).alias("csv")
    )
    mismatch_exprs = ", ".join(
        f"CASE WHEN NOT csv.{name} <=> stored.{name} THEN '{name}' END"
        for name in columns
    )
    diff_expr = f"if(csv IS NULL OR stored IS NULL, array(), array_compact(array({mismatch_exprs}))) AS differing"
    state_expr = """CASE WHEN stored IS NULL THEN 'csv_only'
                    WHEN csv IS NULL THEN 'table_only'
                    WHEN size(differing) = 0 THEN 'same'
                    ELSE 'different' END AS state"""
    return (
        csv_df.join(table_df, key, "full")
        .selectExpr("*", diff_expr)
        .selectExpr(*key, state_expr, "differing")
    )


def find_keyword_name_conflicts(responses: Responses, keywords: DataFrame) -> DataFrame:
    """Find new keywords whose name already belongs to a stored keyword or, failing that, to the lowest incoming id."""
    fetched = extract_current_rows(responses, KEYWORDS).filter(
        "keyword_name IS NOT NULL"
    )
    incoming = materialize(fetched.join(keywords, "keyword_id", "left_anti"))
    all_keywords = keywords.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    name_owners = all_keywords.groupBy("keyword_name").agg(
        F.min(F.struct("is_new", "keyword_id")).alias("holder"),
        F.count("*").alias("claims"),
    )
    conflicts = incoming.join(
        materialize_lookup(name_owners.filter("claims > 1")), "keyword_name"
    )
    return conflicts.filter("keyword_id <> holder.keyword_id").selectExpr(
        "keyword_id",
        "keyword_name",
        "holder.keyword_id AS holder_id",
        "NOT holder.is_new AS holder_stored",
    )
