"""Jobs that export logged result messages as tables and files for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lotmend.jobs.result import JobResult, count_outcomes, finish_job
from lotmend.plans import goods, payloads
from lotmend.sources.folders import VersionedFolder
from lotmend.sources.stored import write_table
from lotmend.sources.text import write_lines


def write_typed_results(history: DataFrame, output_dir: str) -> JobResult:
    """Parse every result once, and persist typed and quarantined messages in a single write.

    In ``results``, the ``kept=typed`` partition holds the nested messages, and ``kept=quarantine``
    holds the raw text and status of all others.
    """
    spark = history.sparkSession
    partition_value = when(col("status") == payloads.OK, "typed").otherwise(
        "quarantine"
    )
    parsed_df = payloads.parse_results(history).withColumn("kept", partition_value)
    with VersionedFolder(spark, f"{output_dir}/results").publish() as path:
        parsed_df.write.partitionBy("kept").parquet(path)
    stored_df = spark.read.schema(parsed_df.schema).parquet(path)
    statuses = (payloads.OK, payloads.MISSING, payloads.BROKEN, payloads.NO_PAYLOAD)
    return finish_job(
        "parse results", stored_df, **count_outcomes(stored_df, "status", statuses)
    )


def write_normalized_results(history: DataFrame, output_dir: str) -> JobResult:
    """Write every parseable result in normalized form, as a table and as JSON Lines."""
    stored_df = write_table(
        payloads.normalize_results(history), f"{output_dir}/normalized"
    )
    write_lines(stored_df, f"{output_dir}/normalized_json", "message")
    return finish_job("normalize results", stored_df, messages=stored_df.count())


def write_specification_lines(history: DataFrame, output_dir: str) -> JobResult:
    """Write the line items of each lot's latest result as a flat table."""
    stored_df = write_table(
        goods.specification_lines(history), f"{output_dir}/specification_lines"
    )
    return finish_job("specification lines", stored_df, lines=stored_df.count())
