"""Current state and history of order lines, rebuilt from a full load and its change data capture (CDC) files.

A line's change records are ordered by ``written_at``, ``file_path`` and ``row_no``. Operation ``D`` deletes
the line. Any other record is a full-row upsert, including full-load records, which have no operation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.times import utc, utc_date, year_month_partitions
from siltworks.operators.change_records import with_order_partitions
from siltworks.operators.ordered import with_running_count_and_lead
from siltworks.operators.skew import get_latest_per_key
from siltworks.schemas import ORDER_LINE_COLUMNS, ORDER_PARTITIONS
from siltworks.sources.datasets import read_dataset
from siltworks.tables import Warehouse

CHANGE_ORDER = ("written_at", "file_path", "row_no")
NET_CHANGES_FROM = utc(2024, 2, 27)
NET_CHANGES_UNTIL = utc(2024, 3, 2)

_ROW_BLOCK_BITS = 16


def is_delete() -> Column:
    return F.col("op").eqNullSafe("D")


def written_on() -> Column:
    """Return the UTC date on which a record's file was written."""
    return utc_date(F.unix_seconds("written_at"))


def _keyed(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    value_columns = [name for name in columns if name != "line_id"]
    return changes.filter(F.col("line_id").isNotNull()).select(
        "line_id", *value_columns, "op", *CHANGE_ORDER
    )


def get_current_lines(
    changes: DataFrame, columns: Sequence[str] = ORDER_LINE_COLUMNS
) -> DataFrame:
    """Return the requested columns from each order line's latest record, excluding deleted lines."""
    return (
        get_latest_per_key(_keyed(changes, columns), ["line_id"], CHANGE_ORDER)
        .filter(~is_delete())
        .select(*columns)
    )


def build_line_versions(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of order lines, with each version's number, validity period and end reason."""
    sequenced_changes = with_running_count_and_lead(
        _keyed(changes, ORDER_LINE_COLUMNS),
        ["line_id"],
        CHANGE_ORDER,
        block=F.struct(
            "written_at", "file_path", F.shiftright("row_no", _ROW_BLOCK_BITS)
        ),
        counted=~is_delete(),
        ahead=F.struct(
            "written_at",
            F.when(is_delete(), "delete").otherwise("change").alias("effect"),
        ),
    )
    return sequenced_changes.filter(~is_delete()).select(
        *ORDER_LINE_COLUMNS,
        F.col("running_count").alias("version"),
        F.col("written_at").alias("valid_from"),
        F.col("next.written_at").alias("valid_to"),
        F.col("next.effect").alias("ended_by"),
    )


def compute_net_changes(
    changes: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return one insert, update or delete for each line whose state differs between ``since`` and ``until``."""
    value_columns = sorted(name for name in ORDER_LINE_COLUMNS if name != "line_id")

    def get_state_as_of(timestamp: datetime) -> Column:
        sort_key = F.when(
            F.col("written_at") < F.lit(timestamp), F.struct(*CHANGE_ORDER)
        )
        return F.max_by(F.when(~is_delete(), F.struct(*value_columns)), sort_key)

    old, new = F.col("old"), F.col("new")
    changed_columns = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in value_columns)
    )
    return (
        _keyed(changes, value_columns)
        .filter(F.col("written_at") < F.lit(max(since, until)))
        .groupBy("line_id")
        .agg(get_state_as_of(since).alias("old"), get_state_as_of(until).alias("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            "line_id",
            F.when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
            F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            old["quantity"].alias("old_quantity"),
            new["quantity"].alias("new_quantity"),
        )
    )


def _compute_daily_deltas(changes: DataFrame) -> DataFrame:
    """Compute the daily change in line count and quantity for each order and order month."""
    dated_changes = _keyed(changes, ["order_id", "order_date", "quantity"]).withColumn(
        "date", written_on()
    )
    daily_states = get_latest_per_key(
        dated_changes, ["line_id", "date"], CHANGE_ORDER
    ).withColumn(
        "until", F.lead("date").over(Window.partitionBy("line_id").orderBy("date"))
    )
    return (
        with_order_partitions(daily_states.filter(~is_delete()))
        .selectExpr(
            *ORDER_PARTITIONS,
            "order_id",
            "quantity",
            "stack(2, date, 1L, until, -1L) AS (date, sign)",
        )
        .filter(F.col("date").isNotNull())
        .groupBy(*ORDER_PARTITIONS, "order_id", "date")
        .agg(
            F.sum("sign").alias("lines"),
            F.sum(F.col("sign") * F.zeroifnull("quantity")).alias("quantity"),
        )
    )


def build_daily_order_snapshots(changes: DataFrame) -> DataFrame:
    """Return end-of-day line, order and quantity totals per order month for each date on which a file was written.

    To avoid exploding every line across all dates, each line state emits a +1 delta when it starts and a -1 delta
    when it ends. Totals are running sums of those deltas. Each window has at most one row per calendar date.
    """
    running_line_count = F.sum("lines").over(
        Window.partitionBy(*ORDER_PARTITIONS, "order_id").orderBy("date")
    )
    order_count_delta = (F.col("open_lines") > 0).cast("int") - (
        F.col("open_lines") > F.col("lines")
    ).cast("int")
    month_window = Window.partitionBy(*ORDER_PARTITIONS).orderBy("date")
    period_totals = (
        _compute_daily_deltas(changes)
        .withColumn("open_lines", running_line_count)
        .groupBy(*ORDER_PARTITIONS, "date")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(
                F.when(F.col("order_id").isNotNull(), order_count_delta).otherwise(0)
            ).alias("orders"),
            F.sum("quantity").alias("quantity"),
        )
        .select(
            *ORDER_PARTITIONS,
            "date",
            F.lead("date").over(month_window).alias("until"),
            F.sum("lines").over(month_window).alias("line_count"),
            F.sum("orders").over(month_window).alias("order_count"),
            F.sum("quantity").over(month_window).alias("quantity_sum"),
        )
        .filter("line_count > 0")
    )
    snapshot_dates = changes.select(written_on().alias("as_of_date")).distinct()
    last_day = F.coalesce(
        F.date_sub("until", 1), snapshot_dates.agg(F.max("as_of_date")).scalar()
    )
    return (
        period_totals.withColumn("last_day", last_day)
        .withColumn(
            "day_number",
            F.explode(F.sequence(F.unix_date("date"), F.unix_date("last_day"))),
        )
        .withColumn("as_of_date", F.date_from_unix_date("day_number"))
        .join(snapshot_dates, "as_of_date", "left_semi")
        .select(
            "as_of_date", *ORDER_PARTITIONS, "line_count", "order_count", "quantity_sum"
        )
    )


def count_appended_rows_by_status(changes: DataFrame) -> DataFrame:
    """Count an append-only table's null-key, delete marker, superseded and current rows per order month."""
    partition_columns = [
        expr.alias(name)
        for name, expr in year_month_partitions(F.col("order_date")).items()
    ]
    appended_totals = changes.groupBy(*partition_columns).agg(
        F.count(F.lit(1)).alias("appended_rows"),
        F.count_if(F.isnull("line_id")).alias("keyless_rows"),
        F.count_if(F.isnotnull("line_id") & is_delete()).alias("delete_marker_rows"),
        F.sum("quantity").alias("appended_quantity"),
    )
    current_totals = (
        get_current_lines(changes, ["order_date", "quantity"])
        .groupBy(*partition_columns)
        .agg(
            F.count(F.lit(1)).alias("current_rows"),
            F.sum("quantity").alias("current_quantity"),
        )
    )
    combined = appended_totals.unionByName(current_totals, allowMissingColumns=True)
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in ORDER_PARTITIONS
    )
    return (
        combined.groupBy(*ORDER_PARTITIONS)
        .agg(*sum_exprs)
        .selectExpr(
            *ORDER_PARTITIONS,
            "appended_rows",
            "keyless_rows",
            "delete_marker_rows",
            "appended_rows - keyless_rows - delete_marker_rows - current_rows AS superseded_rows",
            "current_rows",
            "appended_quantity",
            "current_quantity",
        )
    )


def current_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current order lines to a table partitioned by year and month, and read it back."""
    lines = with_order_partitions(
        get_current_lines(read_dataset(spark, data_dir, "change_file_rows"))
    )
    return (
        Warehouse.scratch(spark)
        .create_from("order_lines", lines, ORDER_PARTITIONS)
        .read()
    )


def order_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every order line to a table and read it back."""
    versions = build_line_versions(read_dataset(spark, data_dir, "change_file_rows"))
    return Warehouse.scratch(spark).create_from("order_line_versions", versions).read()


def order_line_net_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = NET_CHANGES_FROM,
    until: datetime = NET_CHANGES_UNTIL,
) -> DataFrame:
    """Return the net inserts, updates and deletes between ``since`` and ``until`` for downstream consumers."""
    return compute_net_changes(
        read_dataset(spark, data_dir, "change_file_rows"), since, until
    )


def order_lines_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the order totals."""
    return build_daily_order_snapshots(
        read_dataset(spark, data_dir, "change_file_rows")
    )


def appended_versus_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much an append-only change table overcounts each month's order lines."""
    return count_appended_rows_by_status(
        read_dataset(spark, data_dir, "change_file_rows")
    )
