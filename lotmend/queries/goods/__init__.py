"""Queries on the goods, payments and funding reported in each lot's latest result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotmend.jobs.payloads import write_specification_lines
from lotmend.plans import goods
from lotmend.session import new_work_dir
from lotmend.sources.tables import FolderTables


def specification_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the purchased goods into a table of line items."""
    history = FolderTables(spark, data_dir)["lot_history"]
    return write_specification_lines(history, new_work_dir(spark, "goods")).rows


def payment_schedule_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum scheduled payments by fiscal year, month and expense code, with a year-to-date total."""
    return goods.build_payment_schedule(FolderTables(spark, data_dir)["lot_history"])


def funding_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared funding with scheduled payments for each budget account."""
    return goods.funding_by_account(FolderTables(spark, data_dir)["lot_history"])


def delivery_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose monthly deliveries don't sum to the ordered quantity."""
    return goods.delivery_split_check(FolderTables(spark, data_dir)["lot_history"])


def goods_property_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the property values ordered for each goods code."""
    return goods.summarize_property_usage(FolderTables(spark, data_dir)["lot_history"])


def goods_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit prices that are outliers relative to the median price of the same goods."""
    return goods.find_price_outliers(FolderTables(spark, data_dir)["lot_history"])
