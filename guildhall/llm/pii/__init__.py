"""Detect and redact PII by matching anchors with a single automaton and expanding them to spans."""

from guildhall.llm.pii.columns import personal_spans, redacted
from guildhall.llm.pii.parsers import BASE_KINDS, KINDS

__all__ = ["BASE_KINDS", "KINDS", "personal_spans", "redacted"]
