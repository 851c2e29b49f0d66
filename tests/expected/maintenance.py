"""Expected results for the maintenance notification and work order jobs."""

import re
from unittest.mock import ANY

from tests.expected.common import (
    MAINTENANCE_LABELS,
    NOTIFICATIONS,
    WORKORDERS,
    Row,
    as_text,
    max_by_key,
    index_assets_by_name,
    changed,
    current,
    first,
    group_by_key,
    hits,
    join_non_null,
    labelled,
    list_objects,
    list_strings,
    extract_number,
    millis_to_datetime,
    format_metadata,
    string,
)
from tests.expected.extracts import extract_rest_rows, upsert_raw_rows
from tests.expected.hierarchy import (
    asset_hierarchy_sync,
    by_external_id,
    build_maintenance_metadata,
    map_raw_to_assets,
)
from tests.expected.raw_store import CHILD_ID_FIELDS, failures

OPERATIONS, CONFIRMATIONS, OBJECTS = CHILD_ID_FIELDS
SUBTYPE_MAPPINGS = {
    "workorder": Row(
        list_name=None,
        prefix="sap.wo:",
        source="SAP.Workorder",
        texts=(
            "MaintenanceOrderDesc",
            "MaintOrdBasicStartDate",
            "MaintOrdBasicEndDate",
        ),
        metric="output_workorders_total",
    ),
    "workorderOperation": Row(
        list_name=OPERATIONS,
        prefix="sap.wo.operation:",
        source="SAP.WorkorderOperation",
        texts=(
            "OperationDescription",
            "OpErlstSchedldExecStrtDte",
            "OpLtstSchedldExecEndDte",
        ),
        metric="output_wo_operations_total",
    ),
    "workorderConfirmation": Row(
        list_name=CONFIRMATIONS,
        prefix="sap.wo.confirmation:",
        source="SAP.WorkorderConfirmation",
        texts=(
            "OperationDescription",
            "OperationConfirmedStartDate",
            "OperationConfirmedEndDate",
        ),
        metric="output_wo_confirmations_total",
    ),
    "workorderItem": Row(
        list_name=OBJECTS,
        prefix="sap.wo.object:",
        source="SAP.WorkorderObject",
        texts=("NotificationDesc", None, None),
        metric="output_wo_objects_total",
    ),
}
CHILD_NUMBER_FIELDS = {
    "maintenanceOperations": (OPERATIONS, "MaintenanceOrderOperation"),
    "maintenanceConfirmations": (CONFIRMATIONS, "MaintOrderConf"),
    "maintenanceObjects": (OBJECTS, "ObjectNumber"),
}
STATUS_FIELDS = {
    "systemStatusCode": ("to_SystemStatus", "StatusCode"),
    "systemStatusShortName": ("to_SystemStatus", "StatusShortName"),
}


def extract_first_integer(text):
    match = re.search(r"[0-9]{10,}", text or "")
    return int(match[0]) if match and int(match[0]) < 2**63 else None


def parse_strict_date(fields, name):
    return extract_number(r"/Date\((\d{12,13})\)/", string(fields, name))


def hours(fields, name):
    return extract_number(r"(\d+(?:\.\d+)?)", string(fields, name), float)


def list_entries(fields, field_mapping):
    return {
        name: ";".join(list_strings(fields, list_name, field))
        for name, (list_name, field) in field_mapping.items()
        if isinstance(fields.get(list_name), dict)
    }


def make_event(row, fields, text_fields, **attributes):
    description, start, end = (string(fields, name) for name in text_fields)
    return Row(
        description=description,
        start_time=extract_first_integer(start),
        end_time=extract_first_integer(end),
        metadata=build_maintenance_metadata(fields, row.raw_table),
        data_set_id=None,
        fields=fields,
        source_time=row.last_updated_time,
        **attributes,
    )


def index_rows_by_number(tables, raw_table, key_field):
    rows = max_by_key(
        current(tables, raw_table), lambda row: string(row.fields, key_field)
    )
    rows.pop(None, None)
    return rows


def build_notification_events(tables):
    lookup = index_assets_by_name(labelled(tables.assets, MAINTENANCE_LABELS))
    for number, row in index_rows_by_number(
        tables, NOTIFICATIONS, "MaintenanceNotification"
    ).items():
        event = make_event(
            row,
            row.fields,
            ("NotificationText", "RequiredStartDate", "RequiredEndDate"),
            external_id="sap.notification:" + number,
            event_subtype="notification",
            source_system="SAP.Notification",
            asset_ids=hits(lookup, string(row.fields, "TechnicalObjectLabel")),
        )
        event.metadata |= list_entries(row.fields, STATUS_FIELDS)
        yield event


def flatten_workorders(rows):
    """Yield (row, subtype, position, fields, external_id) for each work order and child record.

    The external ID is None if the record fails validation.
    """
    for row in rows:
        for subtype, mapping in SUBTYPE_MAPPINGS.items():
            id_fields = CHILD_ID_FIELDS.get(mapping.list_name, ("MaintenanceOrder",))
            children = list_objects(row.fields, mapping.list_name)
            for position, fields in (
                children if mapping.list_name else [(0, row.fields)]
            ):
                external_id = mapping.prefix + ":".join(
                    as_text(fields.get(name)) or "" for name in id_fields
                )
                errors = list(failures(fields, id_fields))
                yield row, subtype, position, fields, None if errors else external_id


def build_workorder_events(tables, rows=None):
    lookup = index_assets_by_name(labelled(tables.assets, MAINTENANCE_LABELS))
    events = []
    rows = current(tables, WORKORDERS) if rows is None else rows
    for row, subtype, position, fields, external_id in flatten_workorders(rows):
        event = make_event(
            row,
            fields,
            SUBTYPE_MAPPINGS[subtype].texts,
            external_id=external_id,
            event_subtype=subtype,
            source_system=SUBTYPE_MAPPINGS[subtype].source,
            asset_ids=hits(lookup, string(fields, "TechnicalObjectLabel")),
            age=(row.age, position),
        )
        event.metadata["pipelineLastUpdatedTime"] = "2024-07-01T00:00:00Z"
        if subtype == "workorder":
            event.metadata |= list_entries(fields, CHILD_NUMBER_FIELDS)
            for list_name in (OPERATIONS, OBJECTS):
                asset_names = list_strings(fields, list_name, "FunctionalLocation")
                event.asset_ids = sorted(
                    {*event.asset_ids, *hits(lookup, *asset_names)}
                )
        if subtype == "workorderItem":
            asset_names = string(fields, "FunctionalLocation"), string(
                fields, "Equipment"
            )
            event.asset_ids = hits(lookup, *asset_names)
        events += [event] if external_id else []
    return list(by_external_id(events).values())


def head(event):
    times = event.start_time, event.end_time
    classification = "maintenanceObject", event.event_subtype, event.source_system
    return event.external_id, event.description, *times, *classification


def summarize_event(event):
    times = event.start_time, event.end_time
    return event.external_id, event.event_subtype, event.description, *times


def notification_to_events(tables):
    return [
        (*head(e), first(e.asset_ids), format_metadata(e.metadata))
        for e in build_notification_events(tables)
    ]


def workorder_to_events(tables, subtypes=SUBTYPE_MAPPINGS):
    events = (
        event
        for event in build_workorder_events(tables)
        if event.event_subtype in subtypes
    )
    return [
        (*head(event), join_non_null(event.asset_ids), format_metadata(event.metadata))
        for event in events
    ]


def workorder_header_events(tables):
    return workorder_to_events(tables, ["workorder"])


def workorder_operation_events(tables):
    return workorder_to_events(tables, ["workorderOperation"])


def workorder_confirmation_events(tables):
    return workorder_to_events(tables, ["workorderConfirmation"])


def workorder_object_events(tables):
    return workorder_to_events(tables, ["workorderItem"])


def workorder_result_event(tables):
    sample_keys_by_prefix = {
        "sap.wo.object:4000220:1901": ["ProcessingIndicator"],
        "sap.wo.operation:4000021:": ["ForecastedWorkQty", "ConfirmationTotalQuantity"],
    }
    events = sorted(build_workorder_events(tables), key=lambda event: event.external_id)
    for prefix, metadata_keys in sample_keys_by_prefix.items():
        for event in [
            event for event in events if event.external_id.startswith(prefix)
        ][:5]:
            detail = f"externalId [{event.external_id}], description [{event.description or ''}]"
            for key in metadata_keys:
                value = event.metadata.get(key, "missing metadata") or ""
                detail += f", {key.replace('Processing', 'processing')} [{value}]"
            yield "pipeline.result:2024-07-01T00:00:00Z", event.external_id, detail, ANY


def workorder_job_metrics(tables):
    rows = current(tables, WORKORDERS)
    counts = {"input_rows_total": len(rows), "errors": 0} | {
        m.metric: 0 for m in SUBTYPE_MAPPINGS.values()
    }
    for _, subtype, _, _, external_id in flatten_workorders(rows):
        counts[SUBTYPE_MAPPINGS[subtype].metric if external_id else "errors"] += 1
    return counts.items()


def maintenance_metadata_entries(tables):
    for row in current(tables):
        if row.raw_db == "sap-extract":
            for entry in build_maintenance_metadata(row.fields, row.raw_table).items():
                yield row.raw_table, row.row_key, *entry


def maintenance_end_to_end(tables):
    tables = upsert_raw_rows(tables, extract_rest_rows(tables))
    assets = by_external_id(tables.assets)
    incoming = by_external_id(map_raw_to_assets(tables))
    for external_id, action, _, _ in asset_hierarchy_sync(tables):
        if action == "delete":
            del assets[external_id]
        elif action in ("insert", "update"):
            assets[external_id] = changed(incoming[external_id], age=(1, external_id))
    tables = changed(
        tables,
        assets=[
            changed(asset, asset_id=external_id)
            for external_id, asset in assets.items()
        ],
    )
    events = (*build_notification_events(tables), *build_workorder_events(tables))
    return [
        (*summarize_event(event), join_non_null(sorted(set(event.asset_ids))))
        for event in events
    ]


def stale_workorder_children(tables):
    current_ids = {event.external_id for event in build_workorder_events(tables)}
    for event in tables.clean_events:
        match = re.match(
            r"sap\.wo\.(operation|confirmation|object):([^:]*)", event.external_id
        )
        if (
            match
            and "sap.wo:" + match[2] in current_ids
            and event.external_id not in current_ids
        ):
            yield event.external_id, event.event_id, *match.groups()


def notification_to_order_lead_time(tables):
    orders = group_by_key(
        index_rows_by_number(tables, WORKORDERS, "MaintenanceOrder").values(),
        lambda row: string(row.fields, "MaintenanceNotification"),
    )
    for number, row in index_rows_by_number(
        tables, NOTIFICATIONS, "MaintenanceNotification"
    ).items():
        created = parse_strict_date(row.fields, "CreationDate")
        starts = {
            parse_strict_date(order.fields, "MaintOrdBasicStartDate")
            for order in orders[number]
        }
        earliest_start = min(starts - {None}, default=None)
        lead_time = (
            None if None in (earliest_start, created) else earliest_start - created
        )
        yield number, created, len(orders[number]), earliest_start, lead_time


def operations(tables):
    return [
        event
        for event in build_workorder_events(tables)
        if event.event_subtype == "workorderOperation"
    ]


def work_center_monthly_load(tables):
    def get_group_key(fields):
        start = parse_strict_date(fields, "OpErlstSchedldExecStrtDte")
        month = "unknown" if start is None else f"{millis_to_datetime(start):%Y-%m}"
        return string(fields, "WorkCenter") or "", month

    for key, group in group_by_key(
        (event.fields for event in operations(tables)), get_group_key
    ).items():
        planned = [hours(fields, "ForecastedWorkQty") for fields in group]
        confirmed = [hours(fields, "ConfirmationTotalQuantity") for fields in group]
        totals = (float(sum(filter(None, amounts))) for amounts in (planned, confirmed))
        invalid_count = sum(
            None in pair for pair in zip(planned, confirmed, strict=True)
        )
        yield *key, len(group), len(
            {fields["MaintenanceOrder"] for fields in group}
        ), *totals, invalid_count


def workorder_progress(tables):
    by_order = group_by_key(
        build_workorder_events(tables),
        lambda event: string(event.fields, "MaintenanceOrder"),
    )
    for number, events in by_order.items():
        order_operations = [
            e.fields for e in events if e.event_subtype == "workorderOperation"
        ]
        confirmations = [
            e.fields for e in events if e.event_subtype == "workorderConfirmation"
        ]
        planned = sum(
            (hours(fields, "ForecastedWorkQty") or 0 for fields in order_operations),
            0.0,
        )
        actual = sum(
            (hours(fields, "ActualWorkQuantity") or 0 for fields in confirmations), 0.0
        )
        ends = {
            parse_strict_date(fields, "OperationConfirmedEndDate")
            for fields in confirmations
        } - {None}
        if order_operations or confirmations:
            progress = actual / planned if planned else None
            yield number, len(order_operations), planned, len(
                confirmations
            ), actual, max(ends, default=None), progress


def stale_children_delete(tables):
    stale_ids = {row[1] for row in stale_workorder_children(tables)}
    for e in tables.clean_events:
        if e.event_id not in stale_ids:
            core_fields = (
                e.event_id,
                e.external_id,
                e.description,
                e.start_time,
                e.end_time,
            )
            details = (
                format_metadata(e.metadata),
                join_non_null(e.asset_ids),
                e.data_set_id,
                e.last_updated_time,
            )
            yield *core_fields, e.event_type, e.event_subtype, e.source_system, *details
