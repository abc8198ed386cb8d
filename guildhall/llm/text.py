"""Text column expressions shared by several operators. Null text is treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by spaces and the control characters from tab to carriage return. Spark's
# regular expressions and ``bytes.split`` both treat exactly these characters as whitespace.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes."""
    return null_to_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split the text into an array of words, preserving order."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words as a 64-bit integer."""
    return F.size(split_words(text)).cast("long")


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 digest, truncated to the first 16 bytes."""
    return F.unhex(F.substring(F.sha2(encode_utf8(text), 256), 1, 32))
