"""Track the latest service fee charged on each contract from a stream of ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.aggregates import latest_record
from guildhall.functions.numbers import sum_amounts
from guildhall.loads.increments import merge_aggregates
from guildhall.models.contracts import get_contract_terms, filter_fee_charges
from guildhall.sources.reader import Sources
from guildhall.storage.spans import is_within, compute_spans
from guildhall.storage.target import Target
from guildhall.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def service_fee_stream(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each contract's latest service fee, charge count and fee total."""
    target = target or Target.scratch(spark)
    table = target.table(
        "service_fee_stream", keys=["contract_id"], sorted_by="contract_id"
    )
    ledger_df = Sources(spark, source_dir).stream("ledger", pace.files_per_batch)
    charges_df = filter_fee_charges(ledger_df).select(
        "id", "term_id", "created_ts", "service_fee_pct", "amount"
    )
    agg_exprs = [
        F.max("newest").alias("newest"),
        F.sum("charge_count").alias("charge_count"),
        sum_amounts("fee_total").alias("fee_total"),
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Refresh the file listing for each batch so a long-running stream picks up newly added terms.
        terms_df = get_contract_terms(Sources(spark, source_dir)).dropna()
        terms_df = terms_df.where(
            is_within("term_id", compute_spans(batch_df, "term_id"))
        )
        term_fees_df = batch_df.groupBy("term_id").agg(
            latest_record("service_fee_pct").alias("newest"),
            F.count("*").alias("charge_count"),
            F.sum("amount").alias("fee_total"),
        )
        contract_fees_df = (
            term_fees_df.join(terms_df, "term_id")
            .groupBy("contract_id")
            .agg(*agg_exprs)
        )
        merge_aggregates(table, contract_fees_df, agg_exprs, batch_id)

    return run_stream(charges_df, upsert_batch, table, pace).select(
        "contract_id",
        "newest.service_fee_pct",
        F.col("newest.created_ts").alias("charged_ts"),
        "charge_count",
        "fee_total",
    )
