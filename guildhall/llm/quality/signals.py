"""Quality signals: exact counts over each full text, computed per row without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from guildhall.llm.text import WORD_PATTERN, null_to_empty, split_words

PHRASE_WORDS = 3
# The most common function words of English, German, French and Spanish.
FUNCTION_WORDS = [
    *("the", "of", "and", "to", "in", "is", "that", "with"),
    *("der", "die", "und", "das", "den", "von", "mit", "ist"),
    *("le", "la", "les", "de", "des", "et", "un", "du"),
    *("el", "que", "y", "en", "los", "del", "las", "por"),
]

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}+"
_DIGIT_PATTERN = r"[0-9]+"
_PUNCTUATION_PATTERN = r"\p{Punct}+"
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?", '"', "”", "»", "。")

ColumnTransform = Callable[[Column], Column]


def text_signals(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality rules; all are 0 for a null text."""
    text = null_to_empty(text)

    def build_signals(words: Column, lines: Column, distinct_words: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_matching_chars(text, _SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": F.size(lines),
            "n_ended_lines": F.size(F.filter(lines, _ends_a_sentence)),
            "n_distinct_words": F.size(distinct_words),
            "n_function_words": F.size(
                F.array_intersect(distinct_words, F.lit(FUNCTION_WORDS))
            ),
            "n_capitals": _count_matching_chars(text, _UPPERCASE_PATTERN),
            "n_digits": _count_matching_chars(text, _DIGIT_PATTERN),
            "n_punctuation": _count_matching_chars(text, _PUNCTUATION_PATTERN),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    def bind_distinct_words(words: Column, lines: Column) -> Column:
        return _let(
            F.array_distinct(words),
            lambda distinct_words: build_signals(words, lines, distinct_words),
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return F.zip_with(
        F.array(split_words(text)), F.array(lines_with_words), bind_distinct_words
    )[0]


def _let(value: Column, body: ColumnTransform) -> Column:
    """Evaluate ``value`` once for ``body``; Spark would otherwise recompute it per reference."""
    return F.transform(F.array(value), body)[0]


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(F.concat_ws("", F.regexp_extract_all(text, F.lit(pattern), 0)))


def _ends_a_sentence(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(_WHITE_SPACE)), F.lit(1)).isin(*_SENTENCE_ENDS)


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Integers sort faster than strings, so only n-grams with matching hashes are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(PHRASE_WORDS)]

    candidate_starts = _find_duplicate_starts(
        _index_range(F.size(words) - (PHRASE_WORDS - 1)),
        entry=lambda start: F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32)
        + start,
        key_of=lambda entry: F.shiftright(entry, 32),
        start_of=lambda entry: entry.bitwiseAND(2**32 - 1).cast("int"),
    )
    duplicate_starts = _find_duplicate_starts(
        candidate_starts,
        entry=lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("key"), start.alias("at")
        ),
        key_of=lambda entry: entry["key"],
        start_of=lambda entry: entry["at"],
    )
    covered_indices = F.transform(
        duplicate_starts, lambda start: F.sequence(start, start + (PHRASE_WORDS - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered_indices)))


def _find_duplicate_starts(
    starts: Column,
    entry: ColumnTransform,
    key_of: ColumnTransform,
    start_of: ColumnTransform,
) -> Column:
    """Return start offsets with duplicate keys, by sorting entries and comparing adjacent ones."""

    def find_adjacent_duplicates(entries: Column) -> Column:
        indices = _index_range(F.size(entries) - 1)
        matches = F.filter(
            indices, lambda i: key_of(entries[i]) == key_of(entries[i + 1])
        )
        pairs = F.transform(
            matches, lambda i: F.array(start_of(entries[i]), start_of(entries[i + 1]))
        )
        return F.array_distinct(F.flatten(pairs))

    return _let(F.sort_array(F.transform(starts, entry)), find_adjacent_duplicates)


def _index_range(count: Column) -> Column:
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)
