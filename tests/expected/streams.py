"""Expected output tables for the streaming jobs."""

from tests.expected import extracts, maintenance, plant_log
from tests.expected.common import (
    LOG,
    LOG_REFERENCE_FIELD,
    NOTIFICATIONS,
    WORKORDERS,
    index_assets_by_name,
    distinct,
    group_by_key,
    join_non_null,
    list_strings,
    member,
    blank_to_none,
    string,
    writes,
)
from tests.expected.raw_store import histories
from tests.expected.run_log import get_finished_runs

HOUR_MS = 3_600_000


def stream_raw_to_events(tables):
    lookup = index_assets_by_name(tables.assets)
    for row in plant_log.get_latest_valid_rows(writes(tables, LOG)):
        yield *plant_log.get_core_event_fields(row), plant_log.lookup_asset_id(
            lookup, row
        ), row.last_updated_time


def stream_workorder_events(tables):
    for event in maintenance.build_workorder_events(tables, writes(tables, WORKORDERS)):
        yield *maintenance.summarize_event(event), join_non_null(
            event.asset_ids
        ), event.source_time


def stream_rest_to_raw(tables):
    return extracts.rest_extract_to_raw(tables)


def iter_feed_links(tables):
    for poll in tables.feed_polls:
        for item in extracts.parse_feed_items(poll):
            if link := extracts.get_trimmed_child_text(item, "link"):
                yield poll, extracts.get_trimmed_child_text(item, "guid"), link


def stream_new_feed_items(tables):
    return {(guid, link) for _, guid, link in iter_feed_links(tables) if guid}


def stream_feed_fetch_join(tables):
    fetches_by_url = group_by_key(
        filter(extracts.succeeded, tables.cap_fetches), lambda fetch: fetch.url
    )
    return {
        (poll.poll_id, fetch.fetch_id, link, poll.fetched_time, delay)
        for poll, _, link in iter_feed_links(tables)
        for fetch in fetches_by_url[link]
        if 0 <= (delay := fetch.fetched_time - poll.fetched_time) <= HOUR_MS
    }


def stream_raw_write_counts(tables):
    def get_window_key(write):
        return (
            write.raw_db,
            write.raw_table,
            write.last_updated_time // HOUR_MS * HOUR_MS,
        )

    for key, rows in group_by_key(
        distinct(tables.raw_rows, "write_id"), get_window_key
    ).items():
        payload_bytes = sum(len(row.payload.encode()) for row in rows)
        yield *key, len(rows), len(distinct(rows, "row_key")), payload_bytes


def stream_notification_status_changes(tables):
    def has_status(write):
        return isinstance(member(write.fields.get("to_SystemStatus"), "results"), list)

    for history in histories(filter(has_status, writes(tables, NOTIFICATIONS))):
        old_status = None
        for write in history:
            new_status = ";".join(
                list_strings(write.fields, "to_SystemStatus", "StatusShortName")
            )
            if new_status != old_status:
                yield write.write_id, write.row_key, write.last_updated_time, old_status, new_status
            old_status = new_status


def stream_asset_log_bursts(tables):
    by_reference = group_by_key(
        distinct(writes(tables, LOG), "write_id"),
        lambda w: blank_to_none(string(w.fields, LOG_REFERENCE_FIELD)),
    )
    by_reference.pop(None, None)
    for reference, rows in by_reference.items():
        sessions = []
        for time in sorted(row.last_updated_time for row in rows):
            if not sessions or time - sessions[-1][-1] > HOUR_MS // 2:
                sessions.append([])
            sessions[-1].append(time)
        yield from (
            (reference, session[0], session[-1], len(session))
            for session in sessions
            if len(session) >= 3
        )


def stream_job_health(tables):
    finished_by_job = group_by_key(get_finished_runs(tables), lambda run: run.job_name)
    for job, runs in group_by_key(tables.job_runs, lambda run: run.job_name).items():
        status = None
        last_success_time = None
        consecutive_failures = 0
        for run in finished_by_job[job]:
            status = run.run_status
            consecutive_failures = consecutive_failures + 1
            if status == "SUCCESS":
                last_success_time = run.created_time
                consecutive_failures = 0
        yield job, max(
            run.created_time for run in runs
        ), status, last_success_time, consecutive_failures
