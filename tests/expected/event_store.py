"""Expected results for the event store queries."""

from collections import Counter, defaultdict
from itertools import pairwise
from statistics import median

from tests.expected.common import changed, join_non_null, links, format_metadata
from tests.expected.maintenance import build_notification_events, build_workorder_events

VALUE_COLUMNS = (
    "description",
    "start_time",
    "end_time",
    "event_subtype",
    "data_set_id",
)


def simulate_upsert(tables, incoming, matched_action, merge_fn):
    store = {
        event.external_id: ("kept", event.event_id, event)
        for event in tables.clean_events
    }
    for event in incoming:
        if event.external_id in store:
            _, event_id, stored = store[event.external_id]
            store[event.external_id] = matched_action, event_id, merge_fn(stored, event)
        else:
            store[event.external_id] = "inserted", None, event
    for external_id, (action, event_id, event) in store.items():
        values = (getattr(event, column) for column in VALUE_COLUMNS)
        yield external_id, action, event_id, *values, join_non_null(
            event.asset_ids
        ), format_metadata(event.metadata)


def events_upsert_replace(tables):
    return simulate_upsert(
        tables, build_workorder_events(tables), "replaced", lambda _, incoming: incoming
    )


def events_upsert_update(tables):
    def merge_event(stored, incoming):
        updates = {column: getattr(incoming, column) for column in VALUE_COLUMNS}
        return changed(
            stored,
            **{column: value for column, value in updates.items() if value is not None},
            asset_ids=incoming.asset_ids or stored.asset_ids,
            metadata=(stored.metadata or {}) | incoming.metadata,
        )

    return simulate_upsert(
        tables, build_notification_events(tables), "updated", merge_event
    )


def delete_events_by_prefix(tables):
    return [
        (e.event_id, e.external_id, e.event_type, e.event_subtype, e.last_updated_time)
        for e in tables.clean_events
        if not e.external_id.startswith("sap.wo")
    ]


def data_set_inventory(tables):
    data_sets = {row.data_set_id: row.external_id for row in tables.data_sets}
    stores = tables.assets, tables.clean_events, tables.stored_files
    counters = [Counter(record.data_set_id for record in store) for store in stores]
    for key in set(data_sets).union(*counters):
        resolution = (
            "known" if key in data_sets else "unassigned" if key is None else "unknown"
        )
        yield key, resolution, data_sets.get(key), *(
            counter[key] for counter in counters
        )


def group_started_events_by_asset(tables, subtype):
    events_by_asset = defaultdict(list)
    for event in tables.clean_events:
        if event.event_subtype == subtype and event.start_time is not None:
            for asset_id in links(event):
                events_by_asset[asset_id].append(event)
    return events_by_asset


def asset_fault_intervals(tables):
    events_by_asset = group_started_events_by_asset(tables, "notification")
    for asset in tables.assets:
        if starts := sorted(
            event.start_time for event in events_by_asset[asset.asset_id]
        ):
            intervals = [later - earlier for earlier, later in pairwise(starts)]
            stats = (
                (min(intervals), float(median(intervals)))
                if intervals
                else (None, None)
            )
            yield asset.asset_id, asset.asset_name, len(starts), starts[0], starts[
                -1
            ], *stats


def concurrent_workorders(tables):
    for asset_id, events in group_started_events_by_asset(tables, "workorder").items():
        orders = [
            e for e in events if e.end_time is not None and e.start_time <= e.end_time
        ]
        for order in orders:
            overlap_count = sum(
                e.start_time <= order.end_time and order.start_time <= e.end_time
                for e in orders
            )
            yield order.event_id, asset_id, order.external_id, overlap_count - 1
