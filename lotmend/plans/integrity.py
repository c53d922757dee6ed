"""Integrity checks for the join keys used by the repair jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    translate,
    upper,
    when,
)

from lotmend.functions.columns import coalesce_zero
from lotmend.functions.text import strip
from lotmend.operators.joins import join_lookup, anti_join
from lotmend.plans.documents import valid_documents
from lotmend.sources.tables import Tables

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "lot_history.lot_id": "lots.lot_id",
    "error_info.lot_id": "lots.lot_id",
    "contracts.lot_id": "lots.new_lot_id",
    "contracts.deal_id": "deals.id",
    "contract_documents.contract_number": "contracts.contract_number",
    "contract_requests.contract_number": "contracts.contract_number",
}

# Map Russian and Uzbek Cyrillic capitals to their closest Latin letters, visually or phonetically.
_HOMOGLYPH_MAP = ("АВЕЁКМНОРСТУХЎҚҲ", "ABEEKMHOPCTYXYKX")
_TRANSLITERATION_MAP = (
    "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЭЮЯЎҚҒҲ",
    "ABVGDEEJZIYKLMNOPRSTUFXCCSSIEUAOQGH",
)


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Return orphaned foreign key values with the row count an inner join would silently drop."""

    def select_key_values(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return (
            tables[table].select(col(column).alias("value")).filter("value IS NOT NULL")
        )

    def find_orphans(source: str, target: str) -> DataFrame:
        # Aggregating the union of both columns needs only one shuffle, of one row per task and value.
        combined = (
            select_key_values(source)
            .withColumn("refers", lit(True))
            .unionByName(select_key_values(target).withColumn("refers", lit(False)))
        )
        value_counts = combined.groupBy("value").agg(
            count("*").alias("row_count"), bool_and("refers").alias("orphan")
        )
        return value_counts.filter("orphan").select(
            lit(source).alias("source_column"),
            col("value").cast("string").alias("missing_value"),
            "row_count",
        )

    return reduce(
        DataFrame.unionByName, (find_orphans(*pair) for pair in FOREIGN_KEYS.items())
    )


def ambiguous_keys(
    lots: DataFrame, contracts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return keys that map to multiple distinct values, which makes a lookup ambiguous."""
    checks = {
        "lot_to_new_lot": lots.select("lot_id", "new_lot_id"),
        "new_lot_to_lot": lots.select("new_lot_id", "lot_id"),
        "lot_to_status": lots.select("lot_id", "rmq_status"),
        "contract_to_lot": contracts.select("contract_number", "lot_id"),
        "contract_to_document": valid_documents(documents),
    }
    key_value_pairs = (
        df.toDF("key", "partner")
        .dropna()
        .select(
            lit(name).alias("check_name"),
            col("key").cast("string").alias("key_value"),
            col("partner").cast("string"),
        )
        for name, df in checks.items()
    )
    return (
        reduce(DataFrame.unionByName, key_value_pairs)
        .groupBy("check_name", "key_value")
        .agg(count_distinct("partner").alias("partner_count"))
        .filter(col("partner_count") > 1)
    )


def suggest_contract_matches(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """Suggest a likely contract for each request with an unknown contract number.

    Candidates differ from the requested number only in surrounding whitespace, case or script,
    with Cyrillic and Latin letters matched by homoglyph or transliteration. ``suggestion`` is the
    smallest candidate, or null if ``candidate_count`` is 0.
    """
    normalized = upper(strip("contract_number"))
    homoglyph_key, translit_key = (
        translate(normalized, *char_map)
        for char_map in (_HOMOGLYPH_MAP, _TRANSLITERATION_MAP)
    )
    # Inclusion-exclusion: a candidate matching both keys counts twice, so the third subtracts one.
    key_variants = array(
        array(homoglyph_key, lit(None)),
        array(lit(None), translit_key),
        array(homoglyph_key, translit_key),
    )
    match_keys = posexplode(key_variants).alias("way", "loose")
    known_numbers = contracts.select("contract_number").dropna().distinct()
    candidates = (
        known_numbers.select("*", match_keys)
        .groupBy("loose")
        .agg(
            F.min("contract_number").alias("suggestion"), count("*").alias("candidates")
        )
    )
    unmatched_requests = anti_join(
        requests.dropna(subset="contract_number"), known_numbers, ["contract_number"]
    )
    signed_count = when(col("way") == 2, -1).otherwise(1) * coalesce_zero("candidates")
    return (
        join_lookup(unmatched_requests.select("*", match_keys), candidates, ["loose"])
        .groupBy(*requests.columns)
        .agg(
            F.min("suggestion").alias("suggestion"),
            F.sum(signed_count).alias("candidate_count"),
        )
    )
