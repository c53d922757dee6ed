"""Parse, normalize, profile and audit the logged result messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    col,
    count,
    inline,
    lit,
    map_entries,
    map_keys,
    struct,
    transform,
    when,
)

from lotmend.exchange import DEFAULT_SETTINGS, DEFAULT_TARIFF, TariffRates
from lotmend.functions import messages, money
from lotmend.functions.arrays import array_sum
from lotmend.functions.columns import all_of, coalesce_zero
from lotmend.functions.documents import download_link, link_language, linked_document_id
from lotmend.functions.json import json_type
from lotmend.operators.joins import join_lookup, anti_join
from lotmend.operators.rows import evaluate_once
from lotmend.plans.documents import document_per_contract, valid_documents
from lotmend.plans.latest import get_latest_payloads, get_result_messages
from lotmend.plans.links import get_lot_id_mapping, with_new_lot_id
from lotmend.schemas import LONG, PAYLOAD, TEXT, struct_of, array_of_structs

OK = "OK"
MISSING = "MISSING"
BROKEN = "BROKEN"
NO_PAYLOAD = "NO_PAYLOAD"


def parse_results(history: DataFrame) -> DataFrame:
    """Parse each result into a ``status`` and either a typed ``message`` or the raw ``request``."""
    parsed = evaluate_once(
        get_result_messages(history), "parsed", messages.parse_message("request")
    )
    status = (
        when(col("request").isNull(), MISSING)
        .when(col("parsed").isNull(), BROKEN)
        .when(col("parsed.PAYLOAD").isNull(), NO_PAYLOAD)
        .otherwise(OK)
    )
    return parsed.select(
        "history_id",
        "lot_id",
        "created_at",
        status.alias("status"),
        when(status == OK, messages.fill_message_defaults(col("parsed"))).alias(
            "message"
        ),
        when(status != OK, col("request")).alias("request"),
    )


def extract_result_headers(parsed: DataFrame) -> DataFrame:
    """Extract header fields from :func:`parse_results` output; null unless the status is OK."""
    payload = col("message.PAYLOAD")
    count_fields = {
        "goods_count": "SPECIFICATIONS",
        "schedule_count": "GRAFICS",
        "link_count": "LINKS",
    }
    return parsed.select(
        "history_id",
        "lot_id",
        "status",
        payload["CONTRACTNUM"].alias("contract_number"),
        payload["VENDORNAME"].alias("vendor_name"),
        payload["SUMMA"].alias("total"),
        payload["SUMNDS"].alias("vat"),
        payload["AVANS"].alias("advance"),
        payload["AVANSDAY"].alias("advance_days"),
        *(
            when(col("status") == OK, coalesce_zero(array_size(payload[field]))).alias(
                name
            )
            for name, field in count_fields.items()
        ),
    )


def normalize_results(history: DataFrame) -> DataFrame:
    """Normalize each parseable result to the full schema, counting dropped unknown PAYLOAD fields."""
    parsed = evaluate_once(
        get_result_messages(history),
        "parsed",
        messages.parse_message("request", verbatim=True),
    )
    field_names = map_keys(messages.parse_payload_map("request", TEXT))
    return parsed.filter(col("parsed.PAYLOAD").isNotNull()).select(
        "history_id",
        "lot_id",
        array_size(array_except(field_names, lit(PAYLOAD.names))).alias(
            "dropped_count"
        ),
        messages.serialize_message(col("parsed")).alias("message"),
    )


def profile_payload_fields(history: DataFrame) -> DataFrame:
    """Count results by PAYLOAD field name and JSON type."""
    field_types = transform(
        map_entries(messages.parse_payload_map("request")),
        lambda entry: struct(
            entry["key"].alias("member_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    return (
        get_result_messages(history)
        .select("history_id", inline(array_distinct(field_types)))
        .groupBy("member_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("history_id").alias("first_history_id"),
        )
    )


def advance_vat_audit(
    history: DataFrame,
    lots: DataFrame,
    contracts: DataFrame,
    tariff: TariffRates = DEFAULT_TARIFF,
) -> DataFrame:
    """Find lots whose latest result reports a different advance or VAT than the contract implies."""
    reported_amounts = get_latest_payloads(
        history, struct_of(CONTRACTNUM=TEXT, AVANS=LONG, SUMNDS=LONG)
    ).select(
        "lot_id",
        col("CONTRACTNUM").alias("contract_number"),
        coalesce_zero("AVANS").alias("sent_advance"),
        coalesce_zero("SUMNDS").alias("sent_vat"),
    )
    # Use lookup joins to avoid fan-out when many lots and contracts share a marketplace id.
    max_contract_sum = F.max("contract_sum").alias("contract_sum")
    join_keys = ["new_lot_id", "contract_number"]
    contract_sums = with_new_lot_id(contracts).groupBy(*join_keys).agg(max_contract_sum)
    reported_lots = join_lookup(
        get_lot_id_mapping(lots), reported_amounts, ["lot_id"], "inner"
    )
    return (
        join_lookup(reported_lots, contract_sums, join_keys, "inner")
        .groupBy(*reported_amounts.columns)
        .agg(max_contract_sum)
        .select(
            "lot_id",
            "contract_number",
            "contract_sum",
            "sent_advance",
            money.advance("contract_sum", tariff).alias("advance"),
            "sent_vat",
            money.included_vat("contract_sum", tariff).alias("vat"),
        )
        .filter("sent_advance <> advance OR sent_vat <> vat")
    )


def check_totals(history: DataFrame) -> DataFrame:
    """Compare each latest result's goods, schedule and funding sums with its header totals."""
    payload_schema = struct_of(
        SUMMA=LONG,
        AVANS=LONG,
        SPECIFICATIONS=array_of_structs(TOVARSUMMA=LONG),
        GRAFICS=array_of_structs(TOVARSUMMA=LONG, AVANS=LONG),
        FINSRC=array_of_structs(SUMMA=LONG, AVANS=LONG),
    )
    total_fields = {
        "goods_total": "SPECIFICATIONS.TOVARSUMMA",
        "schedule_total": "GRAFICS.TOVARSUMMA",
        "funding_total": "FINSRC.SUMMA",
    }
    advance_fields = {
        "schedule_advance": "GRAFICS.AVANS",
        "funding_advance": "FINSRC.AVANS",
    }
    totals = get_latest_payloads(history, payload_schema).select(
        "lot_id",
        coalesce_zero("SUMMA").alias("total"),
        *(
            array_sum(col(path), "bigint").alias(name)
            for name, path in total_fields.items()
        ),
        coalesce_zero("AVANS").alias("advance"),
        *(
            array_sum(col(path), "bigint").alias(name)
            for name, path in advance_fields.items()
        ),
    )
    checks = [col(name).eqNullSafe(col("total")) for name in total_fields]
    checks += [col(name).eqNullSafe(col("advance")) for name in advance_fields]
    return totals.withColumn("balanced", all_of(checks))


def find_stale_links(
    history: DataFrame,
    documents: DataFrame,
    link_base: str = DEFAULT_SETTINGS.link_base,
) -> DataFrame:
    """Find lots whose latest result links to none of its contract's documents, with a valid link.

    The document id is parsed from the old link and used as a join key, which avoids a
    many-to-many join between a contract's documents and its lots.
    """
    payload_schema = struct_of(CONTRACTNUM=TEXT, LINKS=array_of_structs(LINK=TEXT))
    reported_links = (
        get_latest_payloads(history, payload_schema)
        .select(
            "lot_id",
            col("CONTRACTNUM").alias("contract_number"),
            messages.get_last_link(struct("LINKS")).alias("old_link"),
        )
        .filter(link_language("old_link").isNotNull())
        .withColumn("doc_id", linked_document_id(link_base, "old_link"))
    )
    stale_links = anti_join(
        reported_links, valid_documents(documents), ["contract_number", "doc_id"]
    )
    replacement_docs = document_per_contract(documents).filter(
        col("doc_id").isNotNull()
    )
    new_link = download_link(link_base, "doc_id", link_language("old_link"))
    return join_lookup(
        stale_links.drop("doc_id"), replacement_docs, ["contract_number"], "inner"
    ).select("lot_id", "contract_number", "old_link", new_link.alias("new_link"))
