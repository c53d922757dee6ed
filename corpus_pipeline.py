"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents``, ``labels`` and ``benchmark``. Each stage's output is written as
Parquet to the shared directory and read back by the next stage, so losing an executor recomputes
at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lotmend.llm import decontamination, minhash, packing, quality
from lotmend.llm.queries import read_table
from lotmend.llm.secret_scan import BlobScanCache
from lotmend.llm.tokenizer import Tokenizer
from lotmend.session import build_session, new_work_dir, work_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including empty and null texts."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and near duplicates, keeping the smallest id in each group."""
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Empty and null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept and clean rows are unchanged."""
    scan_cache = BlobScanCache(spark, new_work_dir(spark, "blob-ledger"))
    return scan_cache.redact(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and its position in a sequence.

    Null text is treated as empty.
    """
    return packing.pack_documents(docs, Tokenizer.named())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the materialized final output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(build_session(), args.tables)
    packing.assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
