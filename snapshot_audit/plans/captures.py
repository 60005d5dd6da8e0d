"""Captures: one run of the listing tool against one workspace.

A capture is identified by (workspace, captured_at). The migration checks
compare the latest capture of the source with the latest capture of the
target. Resolving a capture asks Spark for one small aggregate (a handful of
rows, one per capture) and returns plain values, so every later filter on
workspace and capture time is a literal that reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default naming convention of the capture tool: source workspaces are
# recorded under URLs starting with the first prefix, targets with the second.
SOURCE_PREFIX = "https://src-"
TARGET_PREFIX = "https://tgt-"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True, order=True)
class Capture:
    workspace: str
    captured_at_us: int

    @property
    def captured_at(self) -> datetime:
        return _EPOCH + timedelta(microseconds=self.captured_at_us)

    def ts(self) -> Column:
        """The capture time as a timestamp literal."""
        return F.timestamp_micros(F.lit(self.captured_at_us))

    def predicate(self, workspace: str = "workspace", captured_at: str = "captured_at") -> Column:
        return (F.col(workspace) == F.lit(self.workspace)) & (F.col(captured_at) == self.ts())


def captures_predicate(captures: list[Capture]) -> Column:
    cond = F.lit(False)
    for cap in captures:
        cond = cond | cap.predicate()
    return cond


def list_captures(pages: DataFrame, workspace: str | None = None) -> list[Capture]:
    """All captures (of one workspace, or of all), in (workspace, time) order."""
    df = pages if workspace is None else pages.where(F.col("workspace") == workspace)
    rows = (
        df.groupBy("workspace", F.unix_micros("captured_at").alias("us"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return sorted(Capture(r["workspace"], int(r["us"])) for r in rows)


def latest_capture(pages: DataFrame, workspace: str) -> Capture:
    row = (
        pages.where(F.col("workspace") == workspace)
        .agg(F.max(F.unix_micros("captured_at")).alias("us"))
        .collect()[0]
    )
    if row["us"] is None:
        raise ValueError(f"no capture of workspace {workspace!r}")
    return Capture(workspace, int(row["us"]))


def latest_by_workspace(pages: DataFrame) -> dict[str, Capture]:
    """Latest capture of every workspace, from one small aggregate."""
    rows = pages.groupBy("workspace").agg(F.max(F.unix_micros("captured_at")).alias("us")).collect()
    return {r["workspace"]: Capture(r["workspace"], int(r["us"])) for r in rows if r["workspace"] is not None}


def _pick(latest: dict[str, Capture], value: str | None, prefix: str) -> Capture:
    if value is not None:
        if value not in latest:
            raise ValueError(f"no capture of workspace {value!r}")
        return latest[value]
    found = sorted(w for w in latest if w.startswith(prefix))
    if len(found) != 1:
        raise ValueError(f"expected one workspace starting {prefix!r}, found {found}")
    return latest[found[0]]


def resolve_workspace(pages: DataFrame, value: str | None, prefix: str) -> str:
    """``value`` when given, else the one workspace whose URL starts with ``prefix``."""
    if value is not None:
        return value
    return _pick(latest_by_workspace(pages), None, prefix).workspace


def capture_at(latest: Capture, captured_at: datetime | None) -> Capture:
    """The workspace's capture of a given time, or its latest one; a time without zone is UTC."""
    if captured_at is None:
        return latest
    aware = captured_at if captured_at.tzinfo else captured_at.replace(tzinfo=timezone.utc)
    return Capture(latest.workspace, (aware - _EPOCH) // timedelta(microseconds=1))


def resolve_sides(pages: DataFrame, source: str | None = None, target: str | None = None) -> tuple[Capture, Capture]:
    """Latest capture of the source and of the target workspace.

    Without explicit values, the source is the one workspace named with
    ``SOURCE_PREFIX`` and the target the one named with ``TARGET_PREFIX``.
    """
    latest = latest_by_workspace(pages)
    return _pick(latest, source, SOURCE_PREFIX), _pick(latest, target, TARGET_PREFIX)


def resolve_capture(pages: DataFrame, workspace: str | None, prefix: str) -> Capture:
    """Latest capture of ``workspace``, or of the one workspace named with ``prefix``."""
    return _pick(latest_by_workspace(pages), workspace, prefix)
