"""Column expressions for PII detection and redaction.

Each text is processed whole, in linear time and without a shuffle. Results depend only on the text,
so IDs, other columns, duplicate rows and empty tables need no special handling.
"""

from pyspark.sql import Column

from guildhall.llm.pii.scanner import find_spans, redact
from guildhall.llm.text import null_to_empty
from guildhall.llm.workers import map_values


def personal_spans(text: Column | str) -> Column:
    """Return an array of PII spans with ``kind``, ``start`` and ``end``; empty for null text.

    Offsets are in code points, end exclusive. Spans are sorted in ``KINDS`` order, then by start.
    """
    return map_values(
        null_to_empty(text),
        find_spans,
        "array<struct<kind:string,start:long,end:long>>",
    )


def redacted(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``[IP]``, preserving nulls."""
    return map_values(text, lambda value: value and redact(value), "string")
