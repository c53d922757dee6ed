"""PII detection and masking using regexes and a semi-Markov conditional random field (CRF)."""

from lotmend.llm.pii.scan import (
    find_personal_data,
    fit_span_model,
    mask_personal_data,
    starter_model,
)

__all__ = [
    "find_personal_data",
    "fit_span_model",
    "mask_personal_data",
    "starter_model",
]
