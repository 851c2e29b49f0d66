"""Expected results for the run log reports."""

from statistics import fmean

from tests.expected.common import distinct, group_by_key, millis_to_datetime


def get_finished_runs(tables):
    runs = (
        r
        for r in distinct(tables.job_runs, "run_id")
        if r.run_status in ("SUCCESS", "FAILURE")
    )
    return sorted(runs, key=lambda run: (run.created_time, run.run_id))


def job_run_daily_report(tables):
    daily_runs = group_by_key(
        get_finished_runs(tables),
        lambda run: (run.job_name, f"{millis_to_datetime(run.created_time):%F}"),
    )
    for key, runs in daily_runs.items():
        successful_runs = [run for run in runs if run.run_status == "SUCCESS"]
        durations = [
            run.duration_seconds
            for run in successful_runs
            if run.duration_seconds is not None
        ]
        processed_count = sum(run.elements_processed or 0 for run in successful_runs)
        duration_stats = (
            (fmean(durations), max(durations)) if durations else (None, None)
        )
        yield *key, len(runs), len(runs) - len(
            successful_runs
        ), processed_count, *duration_stats, runs[-1].run_status


def job_outages(tables):
    for job, runs in group_by_key(
        get_finished_runs(tables), lambda run: run.job_name
    ).items():
        consecutive_failures = []
        for run in [*runs, None]:
            if run and run.run_status == "FAILURE":
                consecutive_failures.append(run)
            elif consecutive_failures:
                start = consecutive_failures[0].created_time
                recovery = (
                    (run.created_time, run.created_time - start)
                    if run
                    else (None, None)
                )
                yield job, consecutive_failures[0].run_id, start, len(
                    consecutive_failures
                ), *recovery
                consecutive_failures = []
