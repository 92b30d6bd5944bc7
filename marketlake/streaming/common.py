"""Stream sources and the per-micro-batch output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.schemas import TABLES
from marketlake.session import new_work_dir, use_utc
from marketlake.sources.tables import table_path

BATCH = "batch"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def make_dirs(spark: SparkSession, path: str) -> None:
    p, fs = _fs_path(spark, path)
    fs.mkdirs(p)


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` under ``source_dir`` as a file stream with its declared schema.

    A table folder is streamed file by file as files arrive; a table stored as
    a single file is streamed from its parent folder, filtered to that file.
    """
    use_utc(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(source_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, base = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", base).parquet(parent)


WRITERS_PER_KEY = 16


class BatchFolder:
    """A table written one micro-batch at a time, as ``<root>/batch=<id>``.

    With ``partition_by``, each batch is further split into folders by those
    columns (for example the day of a timestamp), so a later micro-batch that
    filters on them reads only the folders it needs.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by or [])
        make_dirs(spark, self.root)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch whole or not at all; one that is there already, as after a replay, stays.

        Rows go to a folder that readers skip, which gets its final name once it is
        complete.  What a stopped or repeated attempt left is never read.
        """
        rows = df.select(*self.schema.fieldNames())
        if self.partition_by:
            # At most this many writers per folder key: few files for a batch that
            # spans many days, several tasks for one that falls on a single day.
            writer_no = F.spark_partition_id() % WRITERS_PER_KEY
            rows = rows.withColumn("_writer", writer_no).repartition(*self.partition_by, "_writer").drop("_writer")
        writer = rows.write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        attempt = f"{self.root}/_attempt-{uuid.uuid4().hex}"
        # Also after a replay, since a stateful stream commits its state as it is read.
        writer.parquet(attempt)
        final, fs = _fs_path(self.spark, f"{self.root}/{BATCH}={int(batch_id)}")
        if not fs.exists(final) and not fs.rename(_fs_path(self.spark, attempt)[0], final):
            raise OSError(f"could not publish {attempt} as {final}")

    def read(self, before: int | None = None) -> DataFrame:
        """All written rows with their batch id; only batches < ``before`` if given."""
        data = [f for f in self.schema.fields if f.name not in self.partition_by]
        parts = [f for f in self.schema.fields if f.name in self.partition_by]
        schema = StructType([*data, StructField(BATCH, LongType()), *parts])
        df = self.spark.read.schema(schema).parquet(self.root).select(*self.schema.fieldNames(), BATCH)
        return df if before is None else df.filter(F.col(BATCH) < F.lit(int(before)))

    def latest(self, keys: list[str]) -> DataFrame:
        """Per key, the rows of the last batch that wrote that key."""
        rows = self.read()
        last = rows.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
        return rows.join(last, [*keys, BATCH]).drop(BATCH)


def work_dir_for(spark: SparkSession, job: str, work_dir: str | None) -> str:
    return work_dir.rstrip("/") if work_dir else new_work_dir(spark, job)


def result_dir(work: str) -> str:
    """A new folder for the final tables of one run; those of earlier runs stay."""
    return f"{work}/results/{uuid.uuid4().hex}"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def start_batches(stream: DataFrame, process, checkpoint: str, name: str, output_mode: str = "append"):
    """Run ``process(batch_df, batch_id)`` over everything available, then stop."""
    return (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Number of hash buckets that split per-asset stream state into folders.
ASSET_STATE_BUCKETS = 64


def asset_state_bucket(col: str = "asset_id"):
    """Folder bucket of an asset id for per-asset stream state."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(ASSET_STATE_BUCKETS)).cast("int")


def day_number(col: str = "ts"):
    """Days since the epoch of a timestamp, as a folder key for time-keyed state."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(86_400 * 1_000_000)).cast("long")


def distinct_values(df: DataFrame, col: str) -> list:
    """The distinct values of a column whose range is bounded (days, buckets)."""
    return [r[0] for r in df.select(col).distinct().collect()]
