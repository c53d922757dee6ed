"""Message log aggregates: majority methods, rejections, active lots and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    max_by,
    substring_index,
    to_date,
)

from lotmend.functions import log
from lotmend.functions.columns import sort_key
from lotmend.operators.aggregates import majority_value
from lotmend.plans.latest import filter_messages_with_lot


def majority_method(history: DataFrame) -> DataFrame:
    """Return the method used by more than half of each lot's messages, if any."""
    return majority_value(
        filter_messages_with_lot(history), ["lot_id"], "method"
    ).withColumnsRenamed(
        {"row_count": "message_count", "majority_value": "majority_method"}
    )


def rejection_reasons(history: DataFrame) -> DataFrame:
    """Count rejections by reason text."""
    return (
        history.filter(log.is_rejection())
        .groupBy(log.rejection_reason().alias("reason"))
        .agg(
            count("*").alias("message_count"),
            count_distinct("lot_id").alias("lot_count"),
            F.max("created_at").alias("last_seen"),
        )
    )


def daily_rejected_backlog(history: DataFrame) -> DataFrame:
    """Count the lots whose latest message is a rejection at the end of each day.

    The backlog is a running sum: a lot adds +1 on the day it enters and -1 on the day it leaves.
    Both windows process at most one row per calendar day, regardless of a lot's message count.
    """
    rejected_flag = log.is_rejection().cast("int")
    end_of_day_flag = max_by(rejected_flag, sort_key(["created_at", "history_id"]))
    daily_states = (
        history.filter(log.has_lot_and_time())
        .groupBy("lot_id", to_date("created_at").alias("log_date"))
        .agg(end_of_day_flag.alias("rejected"))
    )
    previous_flag = lag("rejected", default=0).over(
        Window.partitionBy("lot_id").orderBy("log_date")
    )
    daily_changes = (
        daily_states.withColumn("change", col("rejected") - previous_flag)
        .groupBy("log_date")
        .agg(F.sum("change").alias("net_change"))
    )
    backlog = F.sum("net_change").over(Window.orderBy("log_date"))
    return daily_changes.select("log_date", backlog.alias("backlog"), "net_change")


def active_lots(history: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct lots per method by day, by month and overall.

    Daily HyperLogLog sketches are built in one pass, then merged for the monthly and overall
    estimates. The standard error is about 0.8% at the default precision.
    """
    sketch = hll_sketch_agg("lot_id", precision_bits)
    daily_sketches = (
        history.filter(log.has_lot_and_time() & col("method").isNotNull())
        .groupBy(to_date("created_at").alias("day"), "method")
        .agg(count("*").alias("messages"), sketch.alias("lots"))
    )
    day = col("day").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period", "method")
        .agg(
            F.sum("messages").alias("message_count"),
            hll_sketch_estimate(hll_union_agg("lots")).alias("active_lots"),
        )
    )


def find_heavy_hitter_lots(
    history: DataFrame, share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Find lots with at least ``share`` of a day's messages, using a frequent-items sketch.

    Each task shuffles one fixed-size sketch per day instead of one count per lot. No lot below
    ``share - tolerance`` is reported, and count error is at most ``tolerance`` of the daily total.
    """
    if not 0 < tolerance < share:
        raise ValueError("the tolerance must be positive and smaller than the share")
    threshold = share - tolerance / 2
    # Sketch error is below 3.5 / max_items_tracked of the total, well within half the tolerance.
    top_k = math.ceil(1 / (share - tolerance))
    max_items_tracked = math.ceil(10 / tolerance)
    top_lots = call_function(
        "approx_top_k", col("lot_id"), lit(top_k), lit(max_items_tracked)
    )
    return (
        history.filter(log.has_lot_and_time())
        .groupBy(to_date("created_at").alias("log_date"))
        .agg(count("*").alias("day_total"), top_lots.alias("frequent"))
        .select(
            "log_date",
            inline("frequent").alias("lot_id", "message_estimate"),
            "day_total",
        )
        .filter(col("message_estimate") >= col("day_total") * threshold)
    )
