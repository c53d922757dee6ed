"""Predict whether the budget office will reject a lot's first result.

The model is a logistic regression on the request's faults, so each coefficient measures one
fault's effect on the log-odds of rejection. Lots with the same faults and verdict are aggregated
before training: the log is read once, and the optimizer iterates over at most a few thousand
weighted rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    exp,
    lit,
    try_divide,
)

from lotmend import exchange
from lotmend.exchange import DEFAULT_SETTINGS, RepairSettings
from lotmend.functions import log
from lotmend.functions.columns import coalesce_zero, sort_key
from lotmend.functions.faults import FAULT_NAMES, detect_request_faults
from lotmend.functions.times import moment
from lotmend.operators.aggregates import earliest_per_key
from lotmend.operators.joins import join_lookup
from lotmend.operators.rows import evaluate_once
from lotmend.plans.latest import get_result_messages


def get_first_results(
    history: DataFrame, settings: RepairSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each lot's first result with its ``faults`` and the first verdict after it, if any."""
    messages = history.filter(log.has_lot_and_time())
    order_by = ["created_at", "history_id"]
    results = get_result_messages(messages).select(
        "lot_id", *order_by, detect_request_faults("request", settings).alias("faults")
    )
    first_results = earliest_per_key(results, ["lot_id"], order_by)
    replies = evaluate_once(messages.filter(log.is_reply()), "state", log.reply_state())
    verdicts = replies.filter(
        col("state").isin(exchange.STATE_ACCEPTED, exchange.STATE_REJECTED)
    )
    first_sent = first_results.select("lot_id", sort_key(order_by).alias("sent"))
    later_verdicts = join_lookup(verdicts, first_sent, ["lot_id"], "inner").filter(
        sort_key(order_by) > col("sent")
    )
    first_verdicts = earliest_per_key(later_verdicts, ["lot_id"], order_by).select(
        "lot_id",
        (col("state") == exchange.STATE_REJECTED).alias("rejected"),
        col("created_at").alias("decided_at"),
    )
    return first_results.join(first_verdicts, "lot_id", "left")


def _build_fault_features() -> list[Column]:
    return [array_contains("faults", fault).cast("double") for fault in FAULT_NAMES]


def train_model(results: DataFrame, cutoff: datetime) -> LogisticRegressionModel:
    """Fit the model on results whose verdict arrived before the cutoff."""
    labeled = results.filter(col("decided_at") < moment(cutoff))
    weighted = labeled.groupBy("faults", "rejected").agg(count("*").alias("weight"))
    # Add one fault-free row per class so the fit is defined on empty or single-class data.
    prior = results.sparkSession.range(2).select(
        array().alias("faults"),
        (col("id") == 1).alias("rejected"),
        lit(1).alias("weight"),
    )
    training_data = weighted.unionByName(prior).select(
        array_to_vector(array(*_build_fault_features())).alias("features"),
        col("rejected").cast("double").alias("label"),
        "weight",
    )
    return LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        training_data.repartition(1)
    )


def score(model: LogisticRegressionModel, results: DataFrame) -> DataFrame:
    """Add a ``risk`` column with the rejection probability predicted from ``faults``."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(
            _build_fault_features(), model.coefficients.toArray()
        )
    )
    log_odds = sum(terms, lit(model.intercept))
    return results.withColumn("risk", 1 / (1 + exp(-log_odds)))


def quality(scored: DataFrame) -> DataFrame:
    """Return one row with the verdict count, the exact ROC AUC and the Brier score.

    The unpartitioned window has one row per distinct risk, so at most one per fault combination.
    """
    rejected = col("rejections")
    accepted = col("acceptances")
    risk = col("risk")
    counts_by_risk = scored.groupBy("risk").agg(
        count_if("rejected").cast("double").alias("rejections"),
        count_if(~col("rejected")).cast("double").alias("acceptances"),
    )
    accepted_below = F.sum(accepted).over(Window.orderBy("risk")) - accepted / 2
    verdict_count = F.sum(rejected + accepted)
    squared_error = F.sum(rejected * (1 - risk) ** 2 + accepted * risk**2)
    return counts_by_risk.withColumn("right_pairs", rejected * accepted_below).agg(
        coalesce_zero(verdict_count).cast("long").alias("verdicts"),
        try_divide(F.sum("right_pairs"), F.sum(rejected) * F.sum(accepted)).alias(
            "roc_area"
        ),
        try_divide(squared_error, verdict_count).alias("brier_score"),
    )
