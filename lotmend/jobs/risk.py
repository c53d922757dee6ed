"""Jobs that train, save and apply the rejection risk model."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotmend.exchange import DEFAULT_SETTINGS, RepairSettings
from lotmend.functions import log
from lotmend.functions.faults import detect_request_faults
from lotmend.functions.json import allow_duplicate_json_keys
from lotmend.functions.times import moment
from lotmend.jobs.result import JobResult, finish_job
from lotmend.plans import risk
from lotmend.plans.latest import get_latest_messages
from lotmend.session import checkpoint, run_concurrently
from lotmend.sources.folders import VersionedFolder
from lotmend.sources.stored import write_table

DEFAULT_CUTOFF = datetime(2025, 5, 1)


def train_and_score(
    history: DataFrame,
    output_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    settings: RepairSettings = DEFAULT_SETTINGS,
) -> JobResult:
    """Train on verdicts before the cutoff, save the model, and score first results from then on.

    Evaluation metrics are written next to the model. They are computed on the verdicts of the
    scored lots, which are held out from training.
    """
    spark = history.sparkSession
    first_results_df = checkpoint(risk.get_first_results(history, settings))
    model = risk.train_model(first_results_df, cutoff)
    predictions_df = risk.score(
        model, first_results_df.filter(col("created_at") >= moment(cutoff))
    )
    with VersionedFolder(spark, f"{output_dir}/model").publish() as path:
        scored_df, _ = run_concurrently(
            spark,
            partial(write_table, predictions_df, f"{output_dir}/scores"),
            partial(model.save, path),
        )
    metrics_df = write_table(risk.quality(scored_df), f"{output_dir}/quality")
    return finish_job("rejection model", scored_df, **metrics_df.first().asDict())


def score_requests(
    requests_df: DataFrame, output_dir: str, settings: RepairSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``faults`` and ``risk`` to rows with a ``request``, using the model in ``output_dir``."""
    model_paths = VersionedFolder(
        requests_df.sparkSession, f"{output_dir}/model"
    ).current()
    if not model_paths:
        raise FileNotFoundError(f"no model has been trained in {output_dir}")
    faults = detect_request_faults("request", settings)
    with_faults_df = allow_duplicate_json_keys(requests_df).withColumn("faults", faults)
    return risk.score(LogisticRegressionModel.load(model_paths[0]), with_faults_df)


def score_latest_results(
    history: DataFrame, output_dir: str, settings: RepairSettings = DEFAULT_SETTINGS
) -> JobResult:
    """Write the faults and risk of each lot's latest result, using the model in ``output_dir``."""
    scored_df = score_requests(history.filter(log.is_result()), output_dir, settings)
    latest_df = get_latest_messages(
        scored_df.select("lot_id", "history_id", "created_at", "faults", "risk")
    )
    stored_df = write_table(latest_df, f"{output_dir}/newest_scores")
    return finish_job("score results", stored_df, lots=stored_df.count())
