"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.plans.io import write_parquet
from marketlake.session import new_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    Later steps then restart from the files if an executor is lost, and Spark
    plans joins from the files' true size.
    """
    return write_parquet(df, new_work_dir(df.sparkSession, name))
