"""Writing job outputs.

Every write goes to a folder of its own and is read back from there, which
also cuts the lineage: a lost executor recomputes from the written files, not
from the inputs.  Nothing that exists is ever overwritten or removed: a write to
a path that holds something ends with an error, and a job restarted after a stop
takes a new folder.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.session import new_work_dir


def _plain(path: str) -> str:
    """A folder's path without scheme, repeated slashes or steps to itself, for comparison."""
    return os.path.normpath(re.sub(r"^file:(//)?(?=/)", "", path))


def same_folder(one: str, other: str) -> bool:
    return _plain(one) == _plain(other)


def output_dir(spark: SparkSession, job: str, out_dir: str | None, tables_dir: str | None = None) -> str:
    """The folder a job writes to: ``out_dir`` or a new one.

    An ``out_dir`` equal to ``tables_dir`` is an error, raised before any work is done.
    """
    if not out_dir:
        return new_work_dir(spark, job)
    if tables_dir and same_folder(out_dir, tables_dir):
        raise ValueError(f"{job} cannot overwrite the tables it reads in {tables_dir}; choose another out_dir")
    return out_dir.rstrip("/")


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(found) and system.getFileStatus(found).isFile()


def append_parquet(df: DataFrame, path: str) -> None:
    """Add ``df`` as new files to the Parquet table at ``path``; its files stay as they are."""
    df.write.mode("append").parquet(path)


def write_parquet(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, which must be new, and return it read back.

    ``sort_by`` orders rows inside each file so Parquet statistics let later
    reads skip data (for example by asset and time).
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back, for steps that use it several times."""
    return write_parquet(df, new_work_dir(df.sparkSession, name))


def write_json_lines(df: DataFrame, text_col: str, path: str) -> None:
    """Write one column of JSON text as JSON lines (one object per line)."""
    df.select(text_col).write.text(path)
