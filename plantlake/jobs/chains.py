"""End-to-end job chains, from landed responses to linked events.

Each job reads the previous job's output and skips data that is already stored, so a chain
interrupted at any step can be resumed by rerunning it.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from plantlake.jobs.extract import extract_alerts, extract_feed, extract_rest
from plantlake.jobs.hierarchy import sync_hierarchy
from plantlake.jobs.maintenance import load_notifications, load_workorders
from plantlake.jobs.weather import load_alerts
from plantlake.lake import Lake
from plantlake.sinks.runs import JobResult


class WeatherChainResult(NamedTuple):
    """The results of the weather jobs."""

    feed_items: JobResult
    raw_alerts: JobResult
    events: JobResult


class MaintenanceChainResult(NamedTuple):
    """The results of the maintenance jobs."""

    raw_rows: JobResult
    hierarchy: JobResult
    notifications: JobResult
    workorders: JobResult


def run_weather(lake: Lake) -> WeatherChainResult:
    """Extract raw items from feed polls, extract their alerts, and load the alerts as events."""
    return WeatherChainResult(
        extract_feed(lake), extract_alerts(lake), load_alerts(lake)
    )


def run_maintenance(
    lake: Lake, run_time: datetime | None = None
) -> MaintenanceChainResult:
    """Extract raw rows from responses, sync the hierarchy, and link events to the synced assets."""
    return MaintenanceChainResult(
        extract_rest(lake),
        sync_hierarchy(lake),
        load_notifications(lake),
        load_workorders(lake, run_time=run_time),
    )
