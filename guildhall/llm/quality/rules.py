"""Labelling rules that vote good, bad or abstain based on a document's quality signals."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Rule:
    """SQL conditions on the columns of ``text_signals``. A rule abstains if neither holds."""

    name: str
    bad_if: str = "false"
    good_if: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote as a column expression."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", bad_if="n_symbols > 0.1 * n_words"),
    Rule("shouting", bad_if="n_capitals > 0.3 * word_chars"),
    Rule(
        "punctuation",
        bad_if="n_punctuation > 0.45 * n_words",
        good_if="n_punctuation < 0.3 * n_words AND n_capitals + n_digits < 0.15 * word_chars",
    ),
    Rule("digits", bad_if="n_digits > 0.3 * word_chars"),
    Rule("clutter", bad_if="n_digits + n_punctuation > 0.2 * word_chars"),
    Rule("word_length", bad_if="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        "function_words", bad_if="n_function_words < 2", good_if="n_function_words >= 5"
    ),
    Rule(
        "sentences",
        bad_if="n_ended_lines < 0.25 * n_lines",
        good_if="n_ended_lines > 0.8 * n_lines AND n_punctuation < 0.45 * n_words",
    ),
    Rule("repeated_lines", bad_if="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad_if="n_repeat_words > 0.3 * n_words"),
    Rule("vocabulary", bad_if="n_distinct_words < 3 * sqrt(n_words)"),
)
