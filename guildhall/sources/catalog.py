"""Job that validates all raw sources, registers them as views and counts their rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.operators.frames import create_literal_df, union_all
from guildhall.sources.reader import Sources
from guildhall.sources.schemas import RAW_TABLES, SOURCE_COLUMN


def source_catalog_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every raw table, register each source as a view, and count each source's rows.

    Multi-source tables are grouped by their source column, so undeclared sources are reported too.
    """
    sources = Sources(spark, source_dir)
    sources.verify()
    sources.register()
    tagged_dfs = [
        sources[name].select(
            F.lit(name).alias("table_name"),
            (F.col(SOURCE_COLUMN) if table.sources else F.lit(name)).alias(
                "source_name"
            ),
            F.lit(1).alias("rows"),
        )
        for name, table in RAW_TABLES.items()
    ]
    zero_count_placeholders = create_literal_df(
        spark,
        [(name, name, 0) for name, table in RAW_TABLES.items() if not table.sources],
        "table_name string, source_name string, rows int",
    )
    return (
        union_all([*tagged_dfs, zero_count_placeholders])
        .groupBy("table_name", "source_name")
        .agg(F.sum("rows").alias("row_count"))
    )
