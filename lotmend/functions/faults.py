"""Data quality checks on a single result message that need no reference data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, exists, lit, when

from lotmend import exchange
from lotmend.exchange import DEFAULT_SETTINGS, RepairSettings
from lotmend.functions import money
from lotmend.functions.arrays import array_sum
from lotmend.functions.columns import ColumnOrName, is_true, let, coalesce_zero
from lotmend.functions.documents import linked_document_id
from lotmend.functions.messages import get_last_link, parse_payload_fields
from lotmend.schemas import VARIANT, INT, LONG, TEXT, struct_of, array_of_structs

FAULT_NAMES = (
    "unreadable",
    "wrong_advance",
    "wrong_vat",
    "wrong_procedure",
    "no_register_id",
    "no_unit",
    "bad_link",
    "goods_total",
    "schedule_total",
    "funding_total",
    "schedule_advance",
    "funding_advance",
)

_PAYLOAD_SCHEMA = struct_of(
    SUMMA=LONG,
    AVANS=LONG,
    SUMNDS=LONG,
    PROC_ID=INT,
    REESTR_ID=VARIANT,
    SPECIFICATIONS=array_of_structs(TOVARSUMMA=LONG, TOVAREDIZM=INT),
    GRAFICS=array_of_structs(TOVARSUMMA=LONG, AVANS=LONG),
    FINSRC=array_of_structs(SUMMA=LONG, AVANS=LONG),
    LINKS=array_of_structs(LINK=TEXT),
)


def detect_request_faults(
    request: ColumnOrName, settings: RepairSettings = DEFAULT_SETTINGS
) -> Column:
    """Return the names of the checks a request fails, from :data:`FAULT_NAMES`. Never null."""

    def check_payload(payload: Column) -> Column:
        total = coalesce_zero(payload["SUMMA"])
        advance = coalesce_zero(payload["AVANS"])
        amount = total.cast("decimal(19,0)") / 100
        line_items = payload["SPECIFICATIONS"]
        checks = {
            "wrong_advance": advance != money.advance(amount, settings.tariff),
            "wrong_vat": coalesce_zero(payload["SUMNDS"])
            != money.included_vat(amount, settings.tariff),
            "wrong_procedure": coalesce_zero(payload["PROC_ID"])
            != exchange.REPAIRED_PROCEDURE_ID,
            "no_register_id": payload["REESTR_ID"].isNull(),
            "no_unit": exists(line_items["TOVAREDIZM"], lambda unit: unit.isNull()),
            "bad_link": linked_document_id(
                settings.link_base, get_last_link(payload)
            ).isNull(),
            "goods_total": array_sum(line_items["TOVARSUMMA"], "bigint") != total,
            "schedule_total": array_sum(payload["GRAFICS"]["TOVARSUMMA"], "bigint")
            != total,
            "funding_total": array_sum(payload["FINSRC"]["SUMMA"], "bigint") != total,
            "schedule_advance": array_sum(payload["GRAFICS"]["AVANS"], "bigint")
            != advance,
            "funding_advance": array_sum(payload["FINSRC"]["AVANS"], "bigint")
            != advance,
        }
        failed_checks = array(
            *(when(is_true(check), name) for name, check in checks.items())
        )
        return when(payload.isNull(), lit(["unreadable"])).otherwise(
            array_compact(failed_checks)
        )

    return let(parse_payload_fields(request, _PAYLOAD_SCHEMA), check_payload)
