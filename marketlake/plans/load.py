"""The full load: providers, asset versions and price points from landed payloads.

1. Register new providers from the requests.
2. Turn the landed snapshots into asset upserts and apply them to the history.
3. Flatten the landed charts into points and append the new keys, earliest
   payload (seq, then position in the chart) first.
4. Write the three tables, the quarantined payloads and the rejected entries
   and changes to the output folder.

The parsed changes and chart points are first written to ``<out>/staged/``,
so the payloads are parsed once; independent outputs are written as
concurrent jobs.

Bad payloads and entries are written aside and never stop the load.  Every
output is computed from the inputs alone, so a run restarted with a new output
folder writes the same tables, and a rerun on its own output with the
same payloads changes nothing: known providers stay, changes older than the
current versions are rejected as late, equal upserts are no-ops, and stored
point keys block the append.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import history, ingest, points, providers
from marketlake.plans import params
from marketlake.plans.io import output_dir, write_parquet
from marketlake.sources.tables import read_table

TABLE_NAMES = ("providers", "asset_versions", "price_points")

_SORT = {
    "providers": ["data_source_id"],
    "asset_versions": ["asset_id", "version_no"],
    "price_points": ["asset_id", "data_source_id", "ts"],
}


def staged_inputs(snapshots: DataFrame, charts: DataFrame) -> dict[str, DataFrame]:
    """The payloads turned into asset changes and chart points (nothing written)."""
    return {
        "snapshot_changes": ingest.snapshot_ingest(snapshots),
        "chart_points": ingest.chart_ingest(charts),
    }


def load_tables(
    stored: dict[str, DataFrame],
    requests: DataFrame,
    snapshots: DataFrame,
    charts: DataFrame,
    batch_time,
    staged: dict[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """The new tables and side outputs of a load, as DataFrames (nothing written).

    ``staged`` may hold the output of :func:`staged_inputs` read back from
    files, so the payloads are parsed only once.
    """
    staged = staged or staged_inputs(snapshots, charts)
    changes = staged["snapshot_changes"]
    chart_batch = staged["chart_points"].select(
        "asset_id",
        "data_source_id",
        "ts",
        "close",
        "volume",
        "seq",
        F.struct("seq", "pos").alias("_arrival"),
    )
    added = points.points_append(stored["price_points"], chart_batch, batch_time, order="_arrival")
    return {
        "providers": providers.source_register(stored["providers"], requests, batch_time),
        "asset_versions": history.asset_changes_apply(stored["asset_versions"], changes),
        "price_points": stored["price_points"]
        .select(*points.POINT_COLUMNS)
        .unionByName(added.select(*points.POINT_COLUMNS)),
        "landed_payloads_quarantine": ingest.landed_payloads_quarantine(snapshots, charts),
        "snapshot_entries_rejected": ingest.snapshot_entries_rejected(snapshots),
        "asset_changes_rejected": history.asset_changes_rejected(stored["asset_versions"], changes),
    }


def write_all(outputs: dict[str, DataFrame], out: str, max_parallel: int = 4) -> dict[str, DataFrame]:
    """Write independent outputs as concurrent Spark jobs; returns them read back.

    Each output goes to ``<out>/<name>.parquet``.  Jobs submitted from several
    threads share the executors, so small writes overlap instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {
            name: pool.submit(write_parquet, df, f"{out}/{name}.parquet", _SORT.get(name))
            for name, df in outputs.items()
        }
        return {name: f.result() for name, f in futures.items()}


def _row_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, rows_after) per table, from one aggregate per side."""
    parts = []
    for name in TABLE_NAMES:
        for side, df in (("rows_before", before[name]), ("rows_after", after[name])):
            parts.append(df.agg(F.count(F.lit(1)).alias("_n")).select(
                F.lit(name).alias("table_name"), F.lit(side).alias("_side"), "_n"
            ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name").agg(
        F.max(F.when(F.col("_side") == "rows_before", F.col("_n"))).alias("rows_before"),
        F.max(F.when(F.col("_side") == "rows_after", F.col("_n"))).alias("rows_after"),
    )


def full_load(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    payloads_dir: str | None = None,
    batch_time=params.BATCH_TIME,
) -> DataFrame:
    """Run the full load; returns (table_name, rows_before, rows_after) per table.

    Stored tables are read from ``tables_dir``; the provider requests and the
    landed payloads from ``payloads_dir`` (default: the same folder).  The new
    tables go to ``<out>/<table>.parquet``.
    """
    inputs = payloads_dir or tables_dir
    out = output_dir(spark, "full_load", out_dir, tables_dir)
    stored = {name: read_table(spark, tables_dir, name) for name in TABLE_NAMES}
    snapshots = read_table(spark, inputs, "snapshot_payloads")
    charts = read_table(spark, inputs, "chart_payloads")
    staged = write_all(staged_inputs(snapshots, charts), f"{out}/staged")
    result = load_tables(
        stored,
        read_table(spark, inputs, "provider_requests"),
        snapshots,
        charts,
        batch_time,
        staged,
    )
    written = write_all(result, out)
    return _row_counts(stored, written)
