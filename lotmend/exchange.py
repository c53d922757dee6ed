"""Protocol constants for the budget office exchange, and settings for the repair jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Message methods. A lot's stored status is the method that last changed it.
REQUEST_ETP = "REQUEST_ETP"
RESULT = "RESULTAT"
CONTRACT_INFO = "CONTRACT_INFO"
ERROR_INFO = "ERROR_INFO"
SUCCESS_INFO = "SUCCESS_INFO"
QUERY_INVOICE = "QUERY_FACTURA"
QUERY_PAYMENTS = "QUERY_PAYS_BY_LOTID"

REPLY_METHODS = (CONTRACT_INFO, ERROR_INFO)
# If a lot's latest message has one of these methods, its result is in flight or accepted.
SETTLED_METHODS = (SUCCESS_INFO, RESULT, QUERY_INVOICE, QUERY_PAYMENTS)

# Values of PAYLOAD.STATE in a response.
STATE_ACCEPTED = 2
STATE_REJECTED = 3

# Substrings of the raw response: "is already in the system", the accepted state, and "advance".
DUPLICATE_MARKER = "уже есть в системе"
ACCEPTED_MARKER = '"STATE": 2'
ADVANCE_TERM = "аванс"

# The deal status required for dispatch.
DEAL_SIGNED = 102

# Values set in a repaired message: the procedure id and the unit code of the first line item.
REPAIRED_PROCEDURE_ID = 19
REPAIRED_UNIT_CODE = 1


@dataclass(frozen=True)
class TariffRates:
    """Percentage rates applied to a contract amount. Large contracts use the lower advance rate."""

    advance_rate: int = 30
    large_advance_rate: int = 15
    large_sum: int = 1_000_000_000
    vat_rate: int = 12


@dataclass(frozen=True)
class RepairSettings:
    """Configuration for a repair run.

    Attributes:
        link_base: Base URL for contract file downloads.
        status_since: Statuses are repaired for contracts dated at or after this time.
        status_prefixes: Case-insensitive prefixes of the contract numbers to repair.
        complaints_since: Only complaints at or after this time are considered.
        complaint_term: Case-insensitive keyword that identifies a reply as a complaint.
        tariff: Advance and VAT rates.
    """

    link_base: str = "https://files.example/contract"
    status_since: datetime = datetime(2025, 4, 7, 16, 32, 7, 269237)
    status_prefixes: tuple[str, ...] = ("N", "I")
    complaints_since: datetime = datetime(2025, 4, 7)
    complaint_term: str = ADVANCE_TERM
    tariff: TariffRates = TariffRates()


DEFAULT_SETTINGS = RepairSettings()
DEFAULT_TARIFF = DEFAULT_SETTINGS.tariff
