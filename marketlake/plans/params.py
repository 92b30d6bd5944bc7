"""Default parameters of the standard jobs.

Each job takes these as keyword arguments; the defaults are the settings of
the regular reports over the stored history, which ends near 2026-01-01.
"""

from datetime import datetime, timezone


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


# Batch time stamped on rows written by the loads (registration, ingestion).
BATCH_TIME = utc(2026, 3, 1)
# The reporting window of the range trend and forecast: the last quarter.
WINDOW_START = utc(2025, 10, 1)
WINDOW_END = utc(2025, 12, 31)
# Instant of the point-in-time snapshot.
AS_OF = utc(2025, 7, 1)
# The two instants compared by the change report.
CHANGES_FROM = utc(2025, 1, 1)
CHANGES_TO = utc(2025, 12, 1)
# Start of the asset change feed.
FEED_SINCE = utc(2025, 12, 1)
# Ingestion-time window of the incremental extract: [lo, hi).
INGESTED_FROM = utc(2025, 12, 1)
INGESTED_TO = utc(2026, 1, 1)
# Provider looked up by the single-provider read.
SOURCE_ID = "orbitfeed"
