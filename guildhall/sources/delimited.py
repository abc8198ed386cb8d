"""CSV reader and writer that preserve arbitrary strings and microsecond timestamps."""

from pyspark.sql import DataFrame, SparkSession

# Quotes are doubled and no other character is special; by default NUL escapes the escape character.
# Whitespace is preserved, and the fixed line separator keeps carriage returns from being rewritten.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 500_000


def write_delimited(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory as CSV files with headers."""
    df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, with empty strings as null. Fail on a header mismatch or malformed record."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
