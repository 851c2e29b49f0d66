"""Job run logging and metrics."""

from __future__ import annotations

import logging
import secrets
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from types import TracebackType
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from plantlake.lake import Lake
from plantlake.sinks.stores import now_ms
from plantlake.staging import create_literal_df, run_concurrently
from plantlake.tables import JOB_METRICS, JOB_RUNS, TableSpec

SUCCESS, FAILURE = "SUCCESS", "FAILURE"
_log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's output DataFrame and the run that produced it."""

    rows: DataFrame
    run: JobRun


class JobRun:
    """Context manager that records a single job run.

    On exit, it always appends a row to the run log and writes ``metrics``, including start time
    and duration, to the metrics table. A completion time is added only on success. Job exceptions
    propagate, while errors writing the run log or metrics are only logged.
    """

    def __init__(self, lake: Lake, job_name: str) -> None:
        self.job_name = job_name
        self.start_time = now_ms()
        # Time-ordered ID; random low bits distinguish runs that start in the same millisecond.
        self.run_id = self.start_time << 20 | secrets.randbits(20)
        self.metrics: dict[str, float] = {"errors": 0}
        self.status: str | None = None
        self.message = ""
        self._elements: int | None = None
        self._lake = lake
        self._started = time.monotonic()

    @property
    def elapsed_seconds(self) -> float:
        """Seconds elapsed since the run started."""
        return time.monotonic() - self._started

    @contextmanager
    def timed(self, step: str) -> Iterator[None]:
        """Record a step's duration as the metric ``<step>_seconds``."""
        step_start = self.elapsed_seconds
        try:
            yield
        finally:
            self.count(**{f"{step}_seconds": self.elapsed_seconds - step_start})

    def count(self, **increments: float | None) -> None:
        """Increment the named metrics, treating None as zero."""
        for name, increment in increments.items():
            self.metrics[name] = self.metrics.get(name, 0) + (increment or 0)

    def finish(self, df: DataFrame, element_count: int, message: str) -> JobResult:
        """Set the element count and message for the run log, and return the job result."""
        self._elements, self.message = element_count, message
        return JobResult(df, self)

    def __enter__(self) -> JobRun:
        return self

    def __exit__(
        self,
        error_type: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        end_time = now_ms()
        duration_seconds = self.elapsed_seconds
        self.count(start_time=self.start_time, duration_seconds=duration_seconds)
        if error is None:
            self.status = SUCCESS
            self.count(completion_time=end_time)
        else:
            self.status, self.message = FAILURE, f"Job failed: {error}"
            self.count(errors=1)
        run_key = (self.run_id, self.job_name)
        run_row = (
            *run_key,
            end_time,
            self.status,
            self.message,
            duration_seconds,
            self._elements,
        )
        metric_rows = [
            (*run_key, name, float(value)) for name, value in self.metrics.items()
        ]
        run_concurrently(
            self._lake.spark,
            lambda: self._try_append(JOB_RUNS, [run_row]),
            lambda: self._try_append(JOB_METRICS, metric_rows),
        )

    def _try_append(self, spec: TableSpec, rows: Sequence[Sequence[Any]]) -> None:
        try:
            df = create_literal_df(self._lake.spark, rows, spec.columns)
            self._lake.table(spec).append(df.coalesce(1))
        except Exception:
            _log.exception("Could not write %s for %s.", spec.name, self.job_name)
