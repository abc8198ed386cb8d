"""Identify a text's language by lowest cross-entropy, rejecting texts that fit no model."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from guildhall.llm.language.grams import extract_ngrams
from guildhall.llm.language.kneser_ney import KneserNey, compute_surprisals
from guildhall.llm.text import null_to_empty
from guildhall.llm.workers import arrow_schema, portions, ship_library

UNDETERMINED = "und"
# Text length, in symbols, at which the entropy variance is twice that of a long text.
SHORT_TEXT_LENGTH = 200

_PREDICTION_SCHEMA = (
    "lang string, score double, entropy double, symbols long, rejected boolean"
)


def entropy_tolerance(num_symbols: Column | int) -> Column | float:
    """Return the standard deviation of entropy at this length, relative to that of a long text."""
    return (1 + SHORT_TEXT_LENGTH / num_symbols) ** 0.5


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and, once calibrated, the entropy threshold for accepting a text.

    The threshold is the language's ``usual_entropy`` plus ``margin`` bits times the text's
    ``entropy_tolerance``.
    """

    order: int
    models: Mapping[str, KneserNey]
    usual_entropy: Mapping[str, float] = field(default_factory=dict)
    margin: float = math.inf

    def verdict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang``, ``score``, ``entropy``, ``symbols`` and ``rejected``.

        ``lang`` has the lowest ``entropy`` in bits per symbol over the whole text, with ties broken
        alphabetically. ``score`` is the confidence, from 0 to 1, relative to the other languages.
        A text is ``rejected`` if its entropy exceeds that language's threshold. Texts that are null
        or have no letters are rejected as ``und`` with score 0, as are all if there are no models.
        """
        ship_library()
        broadcast = SparkSession.active().sparkContext.broadcast(self)
        prediction_type = pa.struct(arrow_schema(_PREDICTION_SCHEMA))

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify(texts: pa.Array) -> pa.Array:
            batches = (
                batch[0].to_pylist()
                for batch in portions(pa.record_batch([texts], ["text"]))
            )
            return pa.array(
                [row for batch in batches for row in broadcast.value.judge(batch)],
                prediction_type,
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        return identify.asNondeterministic()(null_to_empty(text))

    def judge(self, texts: Sequence[str]) -> list[tuple]:
        """Return one prediction tuple per text, with the fields described in ``verdict``."""
        languages = sorted(self.models)
        bits, lengths = np.zeros((len(languages), len(texts))), np.zeros(
            len(texts), np.int64
        )
        for batch in extract_ngrams(texts, self.order):
            counts = np.bincount(batch.owners, minlength=len(texts))
            text_indices = counts.nonzero()[0]
            offsets = (np.cumsum(counts) - counts)[text_indices]
            surprisals = compute_surprisals(
                [self.models[language] for language in languages], batch.distinct
            )
            for total, surprisal in zip(bits, surprisals, strict=True):
                total[text_indices] += np.add.reduceat(
                    surprisal.take(batch.which), offsets
                )
            lengths += counts
        return [
            (
                self._decide(languages, total / length, length)
                if languages and any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0, None, 0, True)
            )
            for text, total, length in zip(texts, bits.T, lengths.tolist(), strict=True)
        ]

    def _decide(
        self, languages: list[str], entropies: np.ndarray, num_symbols: int
    ) -> tuple:
        language = languages[entropies.argmin()]
        entropy = float(entropies.min())
        # Adjacent symbols are highly correlated, so use sqrt(n) as the effective sample size.
        score = float(1 / np.exp2((entropy - entropies) * math.sqrt(num_symbols)).sum())
        threshold = self.usual_entropy.get(
            language, math.inf
        ) + self.margin * entropy_tolerance(num_symbols)
        return language, score, entropy, num_symbols, entropy > threshold
