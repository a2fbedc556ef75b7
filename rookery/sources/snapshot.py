"""Archived feature snapshots: ``<root>/features_YYYYMMDD_HHMM`` folders of Parquet."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from rookery.session import list_dirs, path_exists, publish

SNAPSHOT_NAME = re.compile(r"^features_(\d{8}_\d{4})$")


def snapshot_name(ts: datetime | None = None) -> str:
    ts = ts or datetime.now(timezone.utc)
    return f"features_{ts.strftime('%Y%m%d_%H%M')}"


def write_snapshot(df: DataFrame, root: str, ts: datetime | str | None = None) -> str:
    """Write ``df`` as a new snapshot folder under ``root``; earlier snapshots are kept.

    Without ``ts`` the name is the present minute, or the minute after the newest snapshot if that is later.
    """
    root = root.rstrip("/")
    if ts is None:
        ts, stamps = datetime.now(timezone.utc), _stamps(df.sparkSession, root)
        if stamps and snapshot_name(ts) <= f"features_{stamps[-1]}":
            ts = datetime.strptime(stamps[-1], "%Y%m%d_%H%M") + timedelta(minutes=1)
    name = ts if isinstance(ts, str) else snapshot_name(ts)
    if not SNAPSHOT_NAME.match(name):
        name = f"features_{name}"
    if path_exists(df.sparkSession, f"{root}/{name}"):
        raise FileExistsError(f"{root}/{name} exists")
    publish(df, root, name)
    return f"{root}/{name}"


def _stamps(spark: SparkSession, root: str) -> list[str]:
    return sorted(m.group(1) for m in (SNAPSHOT_NAME.match(n) for n in list_dirs(spark, root)) if m)


def latest_snapshot_path(spark: SparkSession, root: str) -> str:
    """The snapshot folder with the newest timestamp in its name; raises when there is none."""
    stamps = _stamps(spark, root)
    if not stamps:
        raise FileNotFoundError(f"no features_YYYYMMDD_HHMM snapshot under {root}")
    return f"{root.rstrip('/')}/features_{stamps[-1]}"


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(latest_snapshot_path(spark, root))
