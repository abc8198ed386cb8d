"""Queries that run each operator on a full corpus table, with a summary row per page or document.

Every query takes a Spark session and a corpus location: a directory of ``<table>.parquet``, or
``catalog:<schema>``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.llm import extraction, mixing, packing, pii, search, warc
from guildhall.llm.language import train_identifier
from guildhall.llm.near_duplicates import near_duplicate_classes
from guildhall.llm.quality import score_quality
from guildhall.llm.substrings import remove_repeats
from guildhall.llm.text import word_count
from guildhall.llm.tokens import token_count
from guildhall.sources.locations import open_location
from guildhall.storage.scratch import materialize, make_scratch_path

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, ``pages`` or ``embeddings``."""
    return open_location(spark, str(corpus)).read_as_stored(table)


def archive_pages(
    spark: SparkSession, corpus: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new directory, then read back and summarise each record."""
    output_dir = output_dir or make_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, corpus, "pages"), output_dir)
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        warc.read_archives(spark, output_dir)
        .withColumns(payload_columns)
        .drop("payload")
    )
    resolved_df = warc.resolve_revisits(
        materialize(records, "records"), list(payload_columns)
    )
    return resolved_df.select("page_id", *payload_columns, "record_type", "refers_to")


def find_nearest_vectors(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by integer inner product, except itself."""
    embeddings = read_table(spark, corpus, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 256).alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % 50 == 0)
    return search.search(search.build_index(vectors), queries, k=5, exclude_own_id=True)


def report_substring_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Report per-document statistics after removing all duplicate 400-byte substrings.

    ``n_shared_words`` counts the words in passages of over 50 words that also occur in another
    document, whether or not those passages meet the byte threshold for removal.
    """
    documents = read_table(spark, corpus, "documents")
    zero = F.lit(0).cast("long")
    shared_word_count = F.aggregate(
        "passages", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(documents, length=400, passage_words=51).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        shared_word_count.alias("n_shared_words"),
    )


def extract_page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with explicit article markup."""
    pages = read_table(spark, corpus, "pages")
    labelled_df = pages.select(
        "html", extraction.marked_text("html").alias("main_text")
    )
    text = extraction.extract_main_text("html", extraction.train_extractor(labelled_df))
    extracted_df = pages.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_corpus(
    spark: SparkSession, corpus: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign each document's tokens to training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, corpus, "documents"), vocabulary)


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count the tokens of each ``text`` with a ``.tiktoken`` vocabulary, and pack them."""
    token_counts = documents.select(
        "doc_id", token_count("text", vocabulary).alias("n_tokens")
    )
    return packing.pack_sequences(token_counts)


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and an 80% similarity threshold."""
    return near_duplicate_classes(read_table(spark, corpus, "documents"))


def score_document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's basic counts, quality probability and ``kept`` flag."""
    return score_quality(read_table(spark, corpus, "documents")).documents.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def detect_personal_data(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, and all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    documents = read_table(spark, corpus, "documents")
    return documents.select("doc_id", pii.personal_spans("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    plan_df = plan_word_mix(read_table(spark, corpus, "documents")).documents
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def plan_word_mix(documents: DataFrame) -> mixing.Mix:
    """Plan a mix by word count using ``SOURCE_WEIGHTS``, with at most three epochs per source."""
    word_counts = documents.select("doc_id", "source", word_count("text").alias("size"))
    return mixing.plan_mix(
        word_counts,
        mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        max_epochs=3,
    )


def predict_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of them from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, corpus, "documents")
    prediction = train_identifier(documents.where(~is_held_out)).verdict("text")
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.entropy",
        "verdict.rejected",
    )
