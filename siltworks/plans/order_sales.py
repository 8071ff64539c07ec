"""Sales aggregates over the current order lines, exact to ten decimal places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.decimals import times_quantity
from siltworks.operators.change_records import with_order_partitions
from siltworks.operators.rollups import with_grand_total
from siltworks.plans.order_history import get_current_lines
from siltworks.schemas import AMOUNT_TYPE, ORDER_PARTITIONS
from siltworks.sources.datasets import read_dataset

_AMOUNTS = {
    "gross_amount": "unit_price",
    "discount_amount": "discount",
    "cost_amount": "supply_cost",
    "tax_amount": "tax",
}
_SALE_COLUMNS = ["order_date", "product_id", "quantity", "unit_price"]


def compute_sales_totals(lines: DataFrame) -> DataFrame:
    """Roll up line counts, order counts and amounts by month, year and overall, excluding null order dates."""
    zero_amount = F.lit(0).cast(AMOUNT_TYPE)
    amounts = {
        name: F.coalesce(
            times_quantity(F.col(unit_col), F.col("quantity")), zero_amount
        )
        for name, unit_col in _AMOUNTS.items()
    }
    sum_exprs = [F.sum(name).alias(name) for name in _AMOUNTS]
    level = (
        F.when(F.grouping("year") == 1, "all")
        .when(F.grouping("month") == 1, "year")
        .otherwise("month")
    )
    totals = (
        with_order_partitions(lines.filter(F.col("order_date").isNotNull()))
        .withColumns(amounts)
        .groupBy(*ORDER_PARTITIONS, "order_id")
        .agg(F.count(F.lit(1)).alias("line_count"), *sum_exprs)
        .rollup(*ORDER_PARTITIONS)
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            *sum_exprs,
        )
    )
    return with_grand_total(totals, ORDER_PARTITIONS)


def rank_top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` products by gross amount, breaking ties by lowest product id.

    Spark applies the rank limit within each task before the shuffle, which avoids a full sort of each month.
    """
    rank_window = Window.partitionBy(*ORDER_PARTITIONS).orderBy(
        F.desc("gross_amount"), "product_id"
    )
    return (
        with_order_partitions(lines.dropna(subset=_SALE_COLUMNS))
        .groupBy(*ORDER_PARTITIONS, "product_id")
        .agg(
            F.sum(times_quantity(F.col("unit_price"), F.col("quantity"))).alias(
                "gross_amount"
            ),
            F.sum("quantity").alias("quantity_sum"),
        )
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .select(
            *ORDER_PARTITIONS,
            "sales_rank",
            "product_id",
            "gross_amount",
            "quantity_sum",
        )
    )


def monthly_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, yearly and grand totals for the current order lines."""
    columns = ["order_id", "order_date", "quantity", *_AMOUNTS.values()]
    return compute_sales_totals(
        get_current_lines(read_dataset(spark, data_dir, "change_file_rows"), columns)
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by gross sales, based on the current order lines."""
    return rank_top_products(
        get_current_lines(
            read_dataset(spark, data_dir, "change_file_rows"), _SALE_COLUMNS
        )
    )
