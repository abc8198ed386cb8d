"""Assign each document a quality probability instead of requiring every rule to pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.llm.quality.label_model import LabelModel
from guildhall.llm.quality.rules import RULES, Rule
from guildhall.llm.quality.signals import text_signals
from guildhall.storage.scratch import materialize

# Documents that are too short to score or mostly repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Vote patterns are collected to the driver; this limit caps them at 3^12.
MAX_RULES = 12


@dataclass(frozen=True)
class QualityScores:
    """The scored ``documents`` and the estimated ``accuracies``, keyed by rule name."""

    documents: DataFrame
    accuracies: dict[str, float]


def score_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> QualityScores:
    """Apply the rules to each ``text``, fit a label model to the votes, and score each document.

    The output has ``doc_id``, the ``text_signals`` counts, ``base_failed``, ``votes`` in rule
    order, the posterior ``quality`` and ``kept``. The input is scanned once, eagerly. Documents
    that fail the base filter are never kept and are excluded from the fit.

    A null text has no words, so it fails the base filter. Null ids are allowed, duplicate rows get
    the same score, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give from 1 to {MAX_RULES} rules")
    signals_df = documents.select("doc_id", F.inline(F.array(text_signals("text"))))
    votes_df = materialize(signals_df, "signals").withColumns(
        {
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
            "votes": F.array(*(rule.vote() for rule in rules)),
        }
    )
    pattern_counts = (
        votes_df.where("NOT base_failed").groupBy("votes").count().collect()
    )
    model = LabelModel.fit(
        {tuple(votes): doc_count for votes, doc_count in pattern_counts}, len(rules)
    )
    quality = model.probability([F.col("votes")[index] for index in range(len(rules))])
    scored_df = votes_df.withColumn("quality", quality).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )
    rule_names = (rule.name for rule in rules)
    return QualityScores(
        scored_df, dict(zip(rule_names, model.accuracies, strict=True))
    )
