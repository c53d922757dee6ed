"""Goods and payment reports built from each lot's latest result message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.types import DataType

from lotmend.functions.arrays import array_sum
from lotmend.functions.columns import coalesce_zero
from lotmend.operators.joins import join_lookup
from lotmend.operators.ranks import lower_median
from lotmend.plans.latest import get_latest_payloads
from lotmend.schemas import INT, LONG, QUANTITY, TEXT, struct_of, array_of_structs
from lotmend.session import checkpoint


def _explode_goods_lines(history: DataFrame, **fields: DataType) -> DataFrame:
    """Return ``lot_id``, ``line_no``, ``goods_code`` and the given fields for each goods line."""
    payloads = get_latest_payloads(
        history, struct_of(SPECIFICATIONS=array_of_structs(TOVAR=TEXT, **fields))
    )
    return (
        payloads.select("lot_id", posexplode("SPECIFICATIONS").alias("index", "line"))
        .filter(col("line").isNotNull())
        .select("lot_id", (col("index") + 1).alias("line_no"), "line.*")
        .withColumnRenamed("TOVAR", "goods_code")
    )


def _sum_hundredths(column: str) -> Column:
    return F.sum(coalesce_zero(column).cast("decimal(28,0)"))


def specification_lines(history: DataFrame) -> DataFrame:
    """Flatten the specifications into one row per goods line."""
    lines = _explode_goods_lines(
        history,
        TOVARNAME=TEXT,
        TOVAREDIZM=INT,
        TOVARAMOUNT=QUANTITY,
        TOVARPRICE=LONG,
        TOVARSUMMA=LONG,
        EXPENSE=TEXT,
        NOTE=array_of_structs(MANUFACTURER=TEXT, COUNTRY=TEXT),
    )
    note = get("NOTE", 0)
    return lines.select(
        "lot_id",
        "line_no",
        "goods_code",
        col("TOVARNAME").alias("goods_name"),
        col("TOVAREDIZM").alias("unit_code"),
        col("TOVARAMOUNT").alias("quantity"),
        col("TOVARPRICE").alias("price"),
        col("TOVARSUMMA").alias("line_total"),
        col("EXPENSE").alias("expense"),
        note["MANUFACTURER"].alias("manufacturer"),
        note["COUNTRY"].alias("country"),
    )


def delivery_split_check(history: DataFrame) -> DataFrame:
    """Return goods lines whose monthly deliveries do not sum to the ordered quantity."""
    lines = _explode_goods_lines(
        history, TOVARAMOUNT=QUANTITY, SPLIT=array_of_structs(TOVARAMOUNT=QUANTITY)
    )
    return lines.select(
        "lot_id",
        "line_no",
        "goods_code",
        coalesce_zero("TOVARAMOUNT").alias("quantity"),
        array_sum(col("SPLIT.TOVARAMOUNT"), "decimal(38,6)").alias("split_quantity"),
    ).filter("quantity <> split_quantity")


def summarize_property_usage(history: DataFrame) -> DataFrame:
    """Count lines and distinct lots per goods code and property value."""
    lines = _explode_goods_lines(
        history, PROPERTIES=array_of_structs(PROP_NUMB=INT, VAL_NUMB=INT)
    )
    property_values = inline(array_distinct("PROPERTIES")).alias(
        "property_no", "value_no"
    )
    return (
        lines.select("lot_id", "goods_code", property_values)
        .dropna()
        .groupBy("goods_code", "property_no", "value_no")
        .agg(
            count("*").alias("line_count"), count_distinct("lot_id").alias("lot_count")
        )
    )


def find_price_outliers(
    history: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their goods code's median."""
    priced_lines = _explode_goods_lines(history, TOVARPRICE=LONG).withColumnRenamed(
        "TOVARPRICE", "price"
    )
    lines = checkpoint(priced_lines.filter("goods_code IS NOT NULL AND price > 0"))
    medians = lower_median(lines, ["goods_code"], "price").filter(
        col("value_count") >= min_lines
    )
    price, median = (col(name).cast("decimal(19,0)") for name in ("price", "median"))
    return (
        join_lookup(lines, medians, ["goods_code"], "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(
            *lines.columns,
            col("median").alias("median_price"),
            col("value_count").alias("line_count"),
        )
    )


def build_payment_schedule(history: DataFrame) -> DataFrame:
    """Sum scheduled payments by fiscal year, month and expense code, with a year-to-date total."""
    schedule_schema = array_of_structs(
        FINYEAR=INT, MONTH=INT, EXPENSE=TEXT, TOVARSUMMA=LONG, AVANS=LONG
    )
    payments = get_latest_payloads(history, struct_of(GRAFICS=schedule_schema)).select(
        "lot_id",
        inline("GRAFICS").alias(
            "fin_year", "fin_month", "expense", "amount", "advance"
        ),
    )
    monthly_totals = (
        payments.dropna(subset=["fin_year", "fin_month"])
        .groupBy("fin_year", "fin_month", "expense")
        .agg(
            count_distinct("lot_id").alias("lot_count"),
            _sum_hundredths("amount").alias("amount"),
            _sum_hundredths("advance").alias("advance"),
        )
    )
    ytd_window = Window.partitionBy("fin_year", "expense").orderBy("fin_month")
    return monthly_totals.withColumn("amount_to_date", F.sum("amount").over(ytd_window))


def funding_by_account(history: DataFrame) -> DataFrame:
    """Compare declared funding with scheduled payments for each budget account."""
    payload_schema = struct_of(
        FINSRC=array_of_structs(KLS=TEXT, SUMMA=LONG),
        GRAFICS=array_of_structs(KLS=TEXT, TOVARSUMMA=LONG),
    )
    zero = lit(0).cast("long")

    def build_entry(account: Column, funded: Column, scheduled: Column) -> Column:
        return struct(
            account.alias("account"),
            funded.alias("funded"),
            scheduled.alias("scheduled"),
        )

    funding = transform(
        "FINSRC", lambda item: build_entry(item["KLS"], item["SUMMA"], zero)
    )
    payments = transform(
        "GRAFICS", lambda item: build_entry(item["KLS"], zero, item["TOVARSUMMA"])
    )
    entries = concat(coalesce(funding, array()), coalesce(payments, array()))
    return (
        get_latest_payloads(history, payload_schema)
        .select("lot_id", inline(entries))
        .filter(col("account").isNotNull())
        .groupBy("account")
        .agg(
            count_distinct("lot_id").alias("lot_count"),
            _sum_hundredths("funded").alias("funded"),
            _sum_hundredths("scheduled").alias("scheduled"),
        )
        .withColumn("shortfall", col("scheduled") - col("funded"))
    )
