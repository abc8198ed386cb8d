"""Export and load the delimited text extract used to exchange openings with other systems."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.numbers import is_invalid_amount, parse_amount
from guildhall.operators.frames import union_all
from guildhall.sources.delimited import read_delimited, write_delimited
from guildhall.sources.schemas import RAW_TABLES, to_ddl
from guildhall.storage.scratch import materialize
from guildhall.storage.target import Target

EXTRACT_COLUMNS = {
    name: RAW_TABLES["openings"].columns[name]
    for name in ("uid", "title", "description", "amount", "is_premium", "created_ts")
}


@dataclass(frozen=True)
class LoadedExtract:
    """The output and quarantine tables of an extract load."""

    loaded: DataFrame
    quarantined: DataFrame

    def outcomes(self) -> DataFrame:
        """Return each extract row with its budget and outcome (loaded or quarantined)."""
        return union_all(
            [
                self.loaded.withColumn("outcome", F.lit("loaded")),
                self.quarantined.drop("amount").withColumn(
                    "outcome", F.lit("quarantined")
                ),
            ]
        )


def write_opening_extract(openings: DataFrame, extract_dir: str) -> None:
    """Write the openings as a delimited extract to a new directory."""
    write_delimited(openings.select(*EXTRACT_COLUMNS), extract_dir)


def read_opening_extract(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read an extract with its declared schema, leaving ``amount`` as a string."""
    return read_delimited(spark, extract_dir, to_ddl(EXTRACT_COLUMNS))


def load_opening_extract(extract: DataFrame, target: Target) -> LoadedExtract:
    """Publish the rows with ``amount`` parsed as ``budget``, and quarantine unparseable rows."""
    # Materialize a columnar copy so the text is parsed only once for both writes.
    df = materialize(extract, "opening-extract")
    amount = F.col("amount")
    is_invalid = is_invalid_amount(amount)
    valid_df = (
        df.where(~is_invalid).withColumn("budget", parse_amount(amount)).drop("amount")
    )
    return LoadedExtract(
        loaded=target.publish_table("opening_extract", valid_df),
        quarantined=target.publish_table(
            "opening_extract_quarantine", df.where(is_invalid)
        ),
    )
