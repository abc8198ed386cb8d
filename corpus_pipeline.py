"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py CORPUS OUTPUT

Each stage takes the session, the previous stage's output, and the corpus location. All but the last
preserve their input columns, including any extra ones. Each result is materialized as Parquet in
the cluster's shared storage, so losing an executor never causes a stage to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall import build_session
from guildhall.llm import mixing, pii, queries
from guildhall.llm.language import train_identifier
from guildhall.llm.near_duplicates import drop_near_duplicates
from guildhall.llm.text import word_count
from guildhall.operators.frames import make_unique_column_name
from guildhall.storage.scratch import materialize, shuffles_freed_early


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier and drop documents with an unknown language or no letters.

    Training uses the existing labels. Null ``lang`` values are filled with the predicted language.
    """
    temp_col = make_unique_column_name("verdict", docs)
    scored_df = docs.withColumn(temp_col, train_identifier(docs).verdict("text"))
    prediction = F.col(temp_col)
    accepted_df = scored_df.where(~prediction["rejected"])
    return accepted_df.withColumn("lang", F.coalesce("lang", prediction["lang"])).drop(
        temp_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = docs.withColumn("text", pii.redacted("text"))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix: documents are dropped, kept, or repeated up to 3 times."""
    return mixing.resample_documents(
        docs, word_count("text"), queries.plan_word_mix(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeats, into sequences of the allowed lengths."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the packed chunks."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with shuffles_freed_early(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet, or catalog:<schema>"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
