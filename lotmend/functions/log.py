"""Predicates and derived columns for the message log. Each references log columns by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from lotmend import exchange
from lotmend.functions.columns import is_true, nulls_last
from lotmend.functions.json import get_integer_at_path, get_string_at_path
from lotmend.functions.text import mask_numbers


def log_order() -> list[Column]:
    """Return chronological sort columns. Null timestamps sort last; ``history_id`` breaks ties."""
    return [*nulls_last("created_at"), col("history_id")]


def has_lot_and_time() -> Column:
    """Return true if the message has both a lot id and a timestamp."""
    return col("lot_id").isNotNull() & col("created_at").isNotNull()


def is_result() -> Column:
    """Return true if the message submits a lot's result."""
    return col("method") == exchange.RESULT


def is_reply() -> Column:
    """Return true if the message is the budget office's reply to a result."""
    return col("method").isin(*exchange.REPLY_METHODS)


def _parse_state_if(prefilter: Column) -> Column:
    """Parse the state only if the response passes a cheap prefilter or may have escaped ASCII."""
    has_ascii_escapes = col("response").contains(r"\u00")
    return when(
        prefilter | has_ascii_escapes, get_integer_at_path("response", "PAYLOAD.STATE")
    )


def response_state() -> Column:
    """The response's PAYLOAD.STATE, bare or quoted; null if it is anything else or broken."""
    return _parse_state_if(col("response").contains('"STATE"'))


def has_rejected_state() -> Column:
    """Return true if :func:`response_state` is the rejected state. Never null."""
    response = col("response")
    rejected_state = exchange.STATE_REJECTED
    prefilter = response.contains('"STATE"') & response.rlike(
        rf'"STATE"\s*:\s*"?0*{rejected_state}'
    )
    return is_true(_parse_state_if(prefilter) == rejected_state)


def reply_state() -> Column:
    """Return the result state reported by a reply. An error always counts as a rejection."""
    method = col("method")
    return when(method == exchange.ERROR_INFO, exchange.STATE_REJECTED).when(
        method == exchange.CONTRACT_INFO, response_state()
    )


def is_rejection() -> Column:
    """Return true if the message rejects a result. Never null."""
    method = col("method")
    is_rejected = (method == exchange.ERROR_INFO) | has_rejected_state()
    return method.isNotNull() & is_reply() & is_rejected


def is_duplicate_notice() -> Column:
    """Return true if the message is an error reporting that the result was already received."""
    has_duplicate_marker = col("response").contains(exchange.DUPLICATE_MARKER)
    return is_true((col("method") == exchange.ERROR_INFO) & has_duplicate_marker)


def already_sent() -> Column:
    """Return true if this latest message means the lot's result must not be resent. Never null.

    Acceptance is detected by a substring match on the raw response, so it also matches truncated
    responses and state 21, and does not match when there is no space after the colon.
    """
    method = col("method")
    has_accepted_marker = col("response").contains(exchange.ACCEPTED_MARKER)
    return is_true(
        method.isin(*exchange.SETTLED_METHODS)
        | is_duplicate_notice()
        | ((method == exchange.CONTRACT_INFO) & has_accepted_marker)
    )


def rejection_reason() -> Column:
    """Return the response's normalized PAYLOAD.MSG with numbers masked; empty if it is missing."""
    return mask_numbers(
        coalesce(get_string_at_path("response", "PAYLOAD.MSG"), lit(""))
    )
