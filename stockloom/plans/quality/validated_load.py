"""Load tables with database-style constraint enforcement, rejecting invalid rows before anything is published.

The input is read once. That pass flags nulls and orphan keys, stages the rows and collects counts through an
``Observation``. Uniqueness is checked on the staged key columns only, which avoids shuffling wide rows.
"""

import json
import logging
from collections.abc import Iterable, Sequence
from functools import partial
from graphlib import TopologicalSorter
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import union_by_name
from stockloom.plans.quality.built_tables import BUILT_RULES
from stockloom.plans.quality.constraints import (
    WAREHOUSE_RULES,
    ForeignKey,
    NotNull,
    Rule,
    Unique,
)
from stockloom.schemas import SCHEMAS, SOURCE_TABLES
from stockloom.session import run_in_parallel
from stockloom.sources.filesystem import SharedPath
from stockloom.sources.loads import Load, WritableTables
from stockloom.sources.scratch import (
    create_local_df,
    materialize,
    scratch_path,
    step_scratch,
)
from stockloom.sources.sql_warehouse import SqlWarehouse
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables

logger = logging.getLogger(__name__)

VALIDATION_MODES = ("quarantine", "strict")
REASON_COLUMN = "refusal_reason"

# A product's brand master is assigned after the load, so brand_master_id is not required here.
LOAD_RULES = (
    *(
        Unique(f"dim_{name}", f"{name}_id")
        for name in ("brand", "category", "color", "size", "store")
    ),
    *(
        rule
        for rule in (*WAREHOUSE_RULES, *BUILT_RULES)
        if rule != NotNull("dim_product", "brand_master_id")
    ),
    Unique("catalog_feed", "feed_id"),
    Unique("raw_catalog", "id_raw"),
    Unique("fact_product_features", "product_id"),
    Unique("analysis_rfm_segments", "customer_id"),
    ForeignKey("fact_product_features", "product_id", "dim_product"),
)


class LoadReport(NamedTuple):
    """Result of one load: the input row count, rejected counts by reason, and whether valid rows were published."""

    table_name: str
    offered_rows: int
    null_rows: int
    orphan_rows: int
    duplicate_rows: int
    published: bool


def quarantine_table_name(table_name: str) -> str:
    return f"{table_name}_refused"


def load_validated(
    warehouse: WritableTables,
    table_name: str,
    df: DataFrame,
    mode: str = "quarantine",
    rules: Sequence[Rule] = LOAD_RULES,
    load_id: str | None = None,
) -> LoadReport:
    """Append the rows that satisfy the table's rules, creating the table if it is declared but missing.

    A row is rejected for the first reason that applies: ``null``, ``orphan`` (a foreign key not in the warehouse),
    or ``duplicate`` (of an existing row, or of a still-valid input row with a lower value in the first column).
    In ``quarantine`` mode, rejected rows are written in full to ``<table_name>_refused`` with their reason.
    In ``strict`` mode, any rejected row prevents the whole load from being published.
    If ``load_id`` matches the table's last published load, the load is skipped and the previous report is returned.
    """
    if mode not in VALIDATION_MODES:
        raise ValueError(f"Unknown validation mode {mode!r}.")
    progress_key = f"load.{table_name}"
    last_id, *last_report = json.loads(warehouse.progress(progress_key) or "[null]")
    if load_id is not None and load_id == last_id:
        return LoadReport(*last_report)

    warehouse.create({table_name} & set(SCHEMAS))
    rules = [rule for rule in rules if rule.table == table_name]
    if warehouse.has(table_name):
        df = (
            warehouse.read(table_name)
            .limit(0)
            .unionByName(df, allowMissingColumns=True)
        )
    with step_scratch(warehouse.spark):
        flagged_df, counts = _flag_invalid_rows(warehouse, df, rules)
        counts["duplicate_rows"] = 0
        for key_cols in (
            rule.parts or [rule.column] for rule in rules if isinstance(rule, Unique)
        ):
            flagged_df, duplicate_count = _reject_duplicates(
                flagged_df,
                key_cols,
                warehouse.read(table_name) if warehouse.has(table_name) else None,
            )
            counts["duplicate_rows"] += duplicate_count
        rejected_count = sum(counts.values()) - counts["offered_rows"]
        report = LoadReport(
            table_name, **counts, published=mode == "quarantine" or not rejected_count
        )
        if report.published:
            changes = {
                table_name: Load(
                    flagged_df.where(F.col(REASON_COLUMN).isNull()).select("row.*")
                )
            }
            if rejected_count:
                changes[quarantine_table_name(table_name)] = Load(
                    flagged_df.dropna(subset=REASON_COLUMN).select(
                        "row.*", REASON_COLUMN
                    )
                )
            for target in filter(warehouse.has, changes):
                for field in (
                    f for f in df.schema if f.name not in warehouse.schema(target).names
                ):
                    warehouse.add_column(
                        target, field.name, field.dataType.simpleString()
                    )
            warehouse.publish(changes, {progress_key: json.dumps([load_id, *report])})
    logger.log(logging.WARNING if rejected_count else logging.INFO, "%s", report)
    return report


def load_all_validated(
    source: Tables,
    warehouse: WritableTables,
    table_names: Iterable[str],
    mode: str,
    rules: Sequence[Rule] = LOAD_RULES,
) -> list[LoadReport]:
    """Load tables in foreign key dependency order, so rejections cascade. A rejected load does not stop the others.

    Tables whose files are unchanged since their last published load are skipped, so an interrupted run can be retried.
    """

    def load_table(name: str) -> LoadReport:
        df = source.read(name)
        return load_validated(warehouse, name, df, mode, rules, _file_fingerprint(df))

    table_names, reports = list(table_names), {}
    foreign_keys = [
        rule
        for rule in rules
        if isinstance(rule, ForeignKey) and rule.dimension in table_names
    ]
    sorter = TopologicalSorter(
        {
            name: {fk.dimension for fk in foreign_keys if fk.table == name}
            for name in table_names
        }
    )
    sorter.prepare()
    warehouse.create(set(table_names) & set(SCHEMAS))
    while ready := sorter.get_ready():
        reports |= run_in_parallel(
            source.spark, {name: partial(load_table, name) for name in ready}
        )
        sorter.done(*ready)
    return [reports[name] for name in table_names]


def validated_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a validated load of all source tables in both modes and return input, rejected and stored row counts."""

    def dry_run(mode: str) -> DataFrame:
        warehouse = SqlWarehouse(spark, scratch_path(spark, "warehouse"))
        reports = load_all_validated(
            open_tables(spark, data_dir), warehouse, SOURCE_TABLES, mode
        )
        name_col, *count_cols, published_col = LoadReport._fields
        schema = ", ".join(
            [
                f"{name_col} string",
                *[f"{col} bigint" for col in count_cols],
                f"{published_col} boolean",
            ]
        )
        stored_counts = union_by_name(
            warehouse.read(table).agg(
                lit(table).alias(name_col), count("*").alias("stored_rows")
            )
            for table in SOURCE_TABLES
        )
        report_df = create_local_df(spark, reports, schema).join(
            stored_counts, name_col
        )
        return report_df.select(
            lit(mode).alias("load_mode"),
            name_col,
            *count_cols,
            "stored_rows",
            published_col,
        )

    return union_by_name(
        run_in_parallel(
            spark, {mode: partial(dry_run, mode) for mode in VALIDATION_MODES}
        ).values()
    )


def _flag_invalid_rows(
    warehouse: Tables, df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, dict[str, int]]:
    """Stage each ``row`` with its deduplication ``precedence`` and any null or orphan rejection reason."""
    row, first_col = F.col("row"), df.columns[0]
    foreign_keys = {
        rule.column: rule.dimension for rule in rules if isinstance(rule, ForeignKey)
    }
    dim_keys = {
        key: _read_dimension_keys(warehouse, foreign_keys[key], key, df)
        for key in df.columns
        if key in foreign_keys
    }
    keyed_df = df.select(
        struct("*").alias("row"),
        *dim_keys,
        xxhash64(first_col, *dim_keys).alias("spread"),
    )
    null_checks = [
        row[rule.column].isNull() for rule in rules if isinstance(rule, NotNull)
    ]
    orphan_checks = [
        F.col(key).isNotNull() & F.col(f"has_{key}").isNull() for key in dim_keys
    ]
    reason = (
        when(_any(null_checks), "null")
        .when(_any(orphan_checks), "orphan")
        .alias(REASON_COLUMN)
    )
    precedence = struct(
        row[first_col].isNull(), row[first_col], monotonically_increasing_id()
    ).alias("precedence")
    flagged_df = join_dimensions(
        keyed_df, optional=dim_keys, spread_by="spread"
    ).select(row, reason, precedence)

    counts = [
        count_if(F.col(REASON_COLUMN) == label).alias(f"{label}_rows")
        for label in ("null", "orphan")
    ]
    observation = Observation()
    return materialize(
        flagged_df.observe(observation, count("*").alias("offered_rows"), *counts)
    ), dict(observation.get)


def _read_dimension_keys(
    warehouse: Tables, dimension: str, key: str, referencing_df: DataFrame
) -> DataFrame:
    dim_df = (
        warehouse.read(dimension)
        if warehouse.has(dimension)
        else referencing_df.limit(0)
    )
    return dim_df.select(key).distinct().withColumn(f"has_{key}", lit(True))


def _reject_duplicates(
    flagged_df: DataFrame, key_cols: Sequence[str], existing_df: DataFrame | None
) -> tuple[DataFrame, int]:
    """Flag and count still-valid rows whose key is already stored or appears in an input row that takes precedence."""
    key_exprs = [F.col("row")[name].alias(name) for name in key_cols]
    is_candidate = F.col(REASON_COLUMN).isNull() & ~_any(
        [expr.isNull() for expr in key_exprs]
    )
    keyed_df = flagged_df.withColumn("key", when(is_candidate, struct(*key_exprs)))
    grouped = keyed_df.dropna(subset="key").groupBy("key")
    key_stats = grouped.agg(
        F.min("precedence").alias("winner"), (count("*") - 1).alias("losers")
    )
    if existing_df is not None and existing_df.inputFiles():
        existing_keys = (
            existing_df.select(struct(*key_cols).alias("key"))
            .join(key_stats, "key", "semi")
            .distinct()
        )
        key_exists = F.col("taken").isNotNull()
        key_stats = key_stats.join(
            existing_keys.withColumn("taken", lit(True)), "key", "left"
        ).withColumns(
            {
                "winner": when(~key_exists, F.col("winner")),
                "losers": F.col("losers") + key_exists.cast("long"),
            }
        )

    observation = Observation()
    json_key = to_json("key").alias("key")
    duplicate_keys = key_stats.where(F.col("losers") > 0).observe(
        observation, F.sum("losers").alias("losers")
    )
    duplicate_keys = materialize(duplicate_keys.select(json_key, "winner", "losers"))
    if not (duplicate_count := observation.get.get("losers") or 0):
        return flagged_df, 0
    joined_df = join_dimensions(
        keyed_df.withColumn("key", json_key),
        optional={"key": duplicate_keys},
        spread_by="precedence",
    )
    is_duplicate = F.col("losers").isNotNull() & ~F.col("winner").eqNullSafe(
        F.col("precedence")
    )
    reason = when(is_duplicate, "duplicate").otherwise(F.col(REASON_COLUMN))
    return (
        joined_df.withColumn(REASON_COLUMN, reason).select(flagged_df.columns),
        duplicate_count,
    )


def _file_fingerprint(df: DataFrame) -> str | None:
    files = [
        (file, *SharedPath(df.sparkSession, unquote(file)).size_and_time())
        for file in df.inputFiles()
    ]
    return sha256(repr(sorted(files)).encode()).hexdigest() if files else None


def _any(conditions: Sequence[Column]) -> Column:
    return greatest(lit(False), lit(False), *conditions)
