"""Read warehouse tables with their declared schemas.

A table is ``<folder>/<name>.parquet``: a single Parquet file or a folder of
Parquet files (for example one partitioned by month).  Schemas are declared,
never inferred, so a scan reads only the columns a plan needs and filters
reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import TABLES
from marketlake.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_growing_table(spark: SparkSession, folders: list[str], name: str) -> DataFrame:
    """Table ``name`` as it lies in all ``folders`` together, with every column that any of its files has.

    Declared columns come first, with their declared types.  The others, such as new
    measures, follow as their files have them, null in files without them.
    """
    use_utc(spark)
    found = spark.read.option("mergeSchema", "true").parquet(*[table_path(f, name) for f in folders])
    declared = TABLES[name]
    known = [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared if f.name in found.columns]
    return found.select(*known, *[c for c in found.columns if c not in declared.names])


def dedupe_by_seq(df: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Count redelivered rows once.

    Rows that share a ``seq`` are copies of one message, so keeping any one of
    them is exact.  This is a hash aggregate on ``seq``: map-side partial
    deduplication, then one shuffle on a near-unique key, so it cannot skew.
    """
    return df.dropDuplicates([seq_col])
