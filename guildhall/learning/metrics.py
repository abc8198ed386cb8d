"""Evaluation metrics on the holdout set, compared with the best constant baseline.

Inputs have ``data_split``, ``label`` and ``score`` columns. A metric over no rows is None.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Metrics = dict[str, float | None]


def _is_in_split(split: str) -> Column:
    return F.col("data_split") == split


def regression_quality(scored: DataFrame) -> Metrics:
    """Compute RMSE for the model and for a baseline that predicts the mean training label."""
    test_label, training_label = (
        F.when(_is_in_split(s), F.col("label")) for s in ("test", "train")
    )
    baseline_bias = F.avg(test_label) - F.avg(training_label)
    metrics_df = scored.agg(
        F.count(test_label).alias("test_rows"),
        F.sqrt(F.avg((test_label - F.col("score")) ** 2)).alias("rmse"),
        F.sqrt(F.var_pop(test_label) + baseline_bias**2).alias("baseline_rmse"),
    )
    return metrics_df.first().asDict()


def label_quality(scored: DataFrame) -> Metrics:
    """Compute accuracy for the model and a baseline that predicts the majority training class."""
    label_counts_df = scored.groupBy("label").agg(
        F.count_if(_is_in_split("train")).alias("training_rows"),
        F.count_if(_is_in_split("test")).alias("test_rows"),
        F.count_if(_is_in_split("test") & (F.col("score") == F.col("label"))).alias(
            "hits"
        ),
    )
    test_count = F.sum("test_rows")
    baseline_correct = F.max_by("test_rows", F.struct("training_rows", "label"))
    metrics_df = label_counts_df.agg(
        F.zeroifnull(test_count).alias("test_rows"),
        F.try_divide(F.sum("hits"), test_count).alias("accuracy"),
        F.try_divide(baseline_correct, test_count).alias("baseline_accuracy"),
    )
    return metrics_df.first().asDict()


def ranking_quality(scored: DataFrame) -> Metrics:
    """Compute ROC AUC from predicted probabilities; a constant baseline scores 0.5."""
    test_df = scored.where(_is_in_split("test"))
    test_count, positive_count = test_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(test_df) if 0 < positive_count < test_count else None
    return {"test_rows": test_count, "area_under_roc": auc}
