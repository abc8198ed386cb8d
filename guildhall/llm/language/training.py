"""Train n-gram language models on labelled texts in Spark and calibrate the rejection threshold."""

import pickle
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildhall.llm.language.grams import extract_ngrams
from guildhall.llm.language.identifier import LanguageIdentifier, entropy_tolerance
from guildhall.llm.language.kneser_ney import KneserNey
from guildhall.llm.workers import (
    BATCH_BYTES,
    Batches,
    map_batches,
    portions,
    batches_to_rows,
)
from guildhall.storage.scratch import Materializer, intermediates, shuffles_freed_early

_COUNT_SCHEMA = "lang string, is_reserved boolean, gram binary, count long"


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for model training and calibration.

    N-grams are counted over all labelled texts. The models are broadcast, so they are limited to
    the ``most_grams`` most frequent n-grams in total, split equally by language, at 12 bytes each.

    One in ``reserve_one_in`` texts is held out for calibration. The margin is chosen to reject a
    ``false_rejections`` fraction of these, with a lower bound of ``least_margin`` bits.
    """

    order: int = 4
    most_grams: int = 1_000_000
    reserve_one_in: int = 10
    false_rejections: float = 0.005
    least_margin: float = 1.0


def train_identifier(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageIdentifier:
    """Eagerly train a language identifier on ``text`` and ``lang``. Other columns are ignored.

    Rows with a null in either column, or with no letters, are skipped. Duplicate rows are counted
    each time. A language with too few texts to hold one out never rejects a text.
    """
    spark = labelled_df.sparkSession
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(settings.reserve_one_in)) == 0
    texts = labelled_df.select("lang", is_holdout.alias("is_reserved"), "text").dropna()
    with shuffles_freed_early(spark), intermediates(spark) as persist:
        counts = (
            map_batches(texts, partial(_count_ngrams, settings.order), _COUNT_SCHEMA)
            .groupBy("lang", "gram")
            .agg(
                F.sum("count").alias("count"),
                F.expr("sum(if(is_reserved, 0, count))").alias("unreserved"),
            )
        )
        top_ngrams = persist(_select_top_ngrams(persist(counts), settings.most_grams))
        uncalibrated = LanguageIdentifier(
            settings.order, _fit_models(top_ngrams, "unreserved", settings.order)
        )
        median_entropy, margin = _calibrate(
            uncalibrated, texts.where("is_reserved"), settings, persist
        )
        models = _fit_models(top_ngrams, "count", settings.order)
    return LanguageIdentifier(settings.order, models, median_entropy, margin)


def _count_ngrams(order: int, batches: Batches) -> Batches:
    """Pre-aggregate counts so that Python emits an n-gram once per chunk, not per occurrence."""
    for chunk in (
        part for batch in batches for part in portions(batch, 4 * BATCH_BYTES)
    ):
        groups = defaultdict(list)
        for lang, is_holdout, text in batches_to_rows([chunk]):
            groups[lang, is_holdout].append(text)
        for labels, texts in groups.items():
            for distinct, inverse_indices, _ in extract_ngrams(texts, order):
                ngrams = pa.array(
                    distinct.view(f"V{distinct.itemsize * order}").ravel().tolist()
                )
                columns = [*(pa.repeat(label, len(ngrams)) for label in labels), ngrams]
                yield pa.record_batch(
                    [*columns, np.bincount(inverse_indices)],
                    ["lang", "is_reserved", "gram", "count"],
                )


def _select_top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` top n-grams, using per-language histograms to avoid a full sort."""
    per_language_limit = limit // max(counts.select("lang").distinct().count(), 1)
    # Use hash bits to break ties between the many n-grams with the same count.
    scored = counts.withColumn(
        "grade", F.col("count") * 64 + F.pmod(F.xxhash64("gram"), F.lit(64))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    histogram = (
        scored.groupBy("lang", "grade").count().withColumn("at_least", cumulative_count)
    )
    within_limit = histogram.where(F.col("at_least") <= per_language_limit)
    cut_offs = within_limit.groupBy("lang").agg(F.min("grade").alias("cut_off"))
    return (
        scored.join(cut_offs, "lang").where("grade >= cut_off").select(counts.columns)
    )


def _fit_models(counts: DataFrame, count_col: str, order: int) -> dict[str, KneserNey]:
    """Fit each language's model from its top n-grams on an executor and collect the models."""

    def fit_model(group: pa.Table) -> pa.Table:
        ngrams = np.frombuffer(b"".join(group["gram"].to_pylist()), np.uint32).reshape(
            -1, order
        )
        model = KneserNey.estimate(ngrams, group[count_col].to_numpy())
        return pa.table({"lang": group["lang"][:1], "model": [pickle.dumps(model)]})

    observed = counts.where(F.col(count_col) > 0).select("lang", "gram", count_col)
    models = observed.groupBy("lang").applyInArrow(
        fit_model, "lang string, model binary"
    )
    return {language: pickle.loads(model) for language, model in models.collect()}


def _calibrate(
    identifier: LanguageIdentifier,
    holdout: DataFrame,
    settings: TrainingSettings,
    persist: Materializer,
) -> tuple[dict[str, float], float]:
    """Return each language's median entropy on held-out texts and the shared rejection margin."""
    predictions = holdout.select(
        F.col("lang").alias("label"), identifier.verdict("text").alias("verdict")
    )
    correct = persist(
        predictions.where("verdict.lang = label AND verdict.symbols > 0").select(
            "verdict.*"
        )
    )
    medians = correct.groupBy("lang").agg(
        F.percentile_approx("entropy", 0.5).alias("usual")
    )
    excess_entropy = (F.col("entropy") - F.col("usual")) / entropy_tolerance(
        F.col("symbols")
    )
    medians = persist(medians)
    quantile = F.percentile_approx(excess_entropy, 1 - settings.false_rejections)
    margin = correct.join(medians, "lang").agg(quantile).first()[0] or 0.0
    return dict(medians.collect()), max(margin, settings.least_margin)
