"""Mappings for the plant's source systems: raw tables, field names and constants.

Jobs use these as defaults. To load another source, declare a similar mapping.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from plantlake.operators.assets import AssetMapping
from plantlake.operators.events import EventMapping, TimeFormat
from plantlake.operators.records import ListField, MetadataRule, RecordType
from plantlake.sources.rest import RestSource
from plantlake.tables import RawTable

# Lineage metadata keys that trace an event back to its raw row.
ORIGIN_KEY = "source:upstreamDataSource"
SOURCE_TIME_KEY = "source:lastUpdatedTime"

# Control room log.

LOG_ENTRIES = RawTable("plant-extract", "log-entry")
ARCHIVED_LOG_ENTRIES = RawTable("plant-archive", "log-entry")
LOG_DATA_SET = "dataset:plant-log"
LOG_WATERMARK_KEY = "statestore:my-raw-to-clean-pipeline"
LOG_ASSET_REF_FIELD = "RawAssetNameReferenceColumn"

LOG_ENTRY = EventMapping(
    kind="log_entries",
    id_prefix="source-name:",
    id_fields=("RawExtIdColumn",),
    other_mandatory=("RawDescriptionColumn",),
    description_fields=("RawDescriptionColumn",),
    start_field="RawStartDateTimeColumn",
    end_field="RawEndDateTimeColumn",
    event_type="event-type",
    event_subtype="event-subtype",
    source_system="data-source-name",
    reference_fields=(LOG_ASSET_REF_FIELD,),
    metadata=MetadataRule(
        skip_names=("exclude-column-a", "exclude-column-b", "exclude-column-c"),
        skip_prefixes=("exclude__",),
        origin_key=ORIGIN_KEY,
        source_time_key=SOURCE_TIME_KEY,
    ),
)
# Log entries that a later stage links to assets using their metadata.
UNLINKED_LOG_ENTRY = replace(
    LOG_ENTRY,
    reference_fields=(),
    metadata=replace(LOG_ENTRY.metadata, origin_key="dataSource", source_time_key=None),
)

# Maintenance system.

MAINTENANCE_DB = "sap-extract"
LOCATIONS = RawTable(MAINTENANCE_DB, "functional-location")
EQUIPMENT = RawTable(MAINTENANCE_DB, "equipment")
WORK_CENTERS = RawTable(MAINTENANCE_DB, "workcenter")
NOTIFICATIONS = RawTable(MAINTENANCE_DB, "notification")
WORKORDERS = RawTable(MAINTENANCE_DB, "workorder")

MAINTENANCE_SERVICE = RestSource(
    raw_db=MAINTENANCE_DB,
    payload_path="d.results",
    key_fields={
        LOCATIONS.table: ("Mandt", "Functionallocation"),
        EQUIPMENT.table: ("Mandt", "Equipment"),
        WORK_CENTERS.table: ("WorkCenterInternalID",),
        NOTIFICATIONS.table: ("Mandt", "MaintenanceNotification"),
        WORKORDERS.table: ("Mandt", "MaintenanceOrder"),
    },
)
MAINTENANCE_METADATA_RULE = MetadataRule(
    skip_names=("__metadata",),
    skip_prefixes=("to_",),
    readable_dates=True,
    table_key="sourceTableRaw",
)
MAINTENANCE_REFERENCE_FIELD = "TechnicalObjectLabel"

# Synthetic roots for assets outside the plant hierarchy: external id, name and description.
UNASSIGNED_ROOT = "synthetic:unassignedEquipmentRoot"
WORK_CENTER_ROOT = "synthetic:workCenterRoot"
SYNTHETIC_SOURCE = "assetPipeline"
SYNTHETIC_ROOTS = (
    (
        UNASSIGNED_ROOT,
        "Unassigned equipment",
        "Synthetic root node for unassigned equipment.",
    ),
    (WORK_CENTER_ROOT, "Work centers", "Synthetic root node for work centers."),
)

LOCATION_MAPPING = AssetMapping(
    kind="locations",
    id_prefix="sap.floc:",
    id_fields=("Functionallocation",),
    name_field="Functionallocation",
    description_field="Functionallocation",
    parent_prefix="sap.floc:",
    parent_field="Superiorfunctionallocation",
    source_system="SAP.Floc",
    label="label:functional-location",
    metadata=MAINTENANCE_METADATA_RULE,
)
EQUIPMENT_MAPPING = AssetMapping(
    kind="equipment",
    id_prefix="sap.eq:",
    id_fields=("Equipment",),
    name_field="Equipment",
    description_field="Equipment",
    parent_prefix=LOCATION_MAPPING.id_prefix,
    parent_field="Parentreference",
    default_parent=UNASSIGNED_ROOT,
    needs_parent=True,
    source_system="SAP.Equipment",
    label="label:equipment",
    metadata=MAINTENANCE_METADATA_RULE,
)
WORK_CENTER_MAPPING = AssetMapping(
    kind="work_centers",
    id_prefix="sap.workcenter:",
    id_fields=("WorkCenterInternalID",),
    other_mandatory=("WorkCenter", "WorkCenterDesc"),
    name_field="WorkCenter",
    description_field="WorkCenterDesc",
    default_parent=WORK_CENTER_ROOT,
    needs_parent=True,
    source_system="SAP.WorkCenter",
    label="label:work-center",
    metadata=MAINTENANCE_METADATA_RULE,
)
# Maintenance events link only to assets with one of these labels.
MAINTENANCE_LABELS = (LOCATION_MAPPING.label, EQUIPMENT_MAPPING.label)

STATUS_NAMES_FIELD = ListField("to_SystemStatus", "StatusShortName")
NOTIFICATION_MAPPING = EventMapping(
    kind="notifications",
    id_prefix="sap.notification:",
    id_fields=("MaintenanceNotification",),
    description_fields=("NotificationText",),
    start_field="RequiredStartDate",
    end_field="RequiredEndDate",
    time_format=TimeFormat.DIGIT_RUN,
    event_type="maintenanceObject",
    event_subtype="notification",
    source_system="SAP.Notification",
    reference_fields=(MAINTENANCE_REFERENCE_FIELD,),
    metadata=replace(
        MAINTENANCE_METADATA_RULE,
        list_entries={
            "systemStatusCode": ListField("to_SystemStatus", "StatusCode"),
            "systemStatusShortName": STATUS_NAMES_FIELD,
        },
    ),
)

OPERATION_MAPPING = EventMapping(
    kind="wo_operations",
    list_name="to_MaintOrderOperation",
    id_prefix="sap.wo.operation:",
    id_fields=("MaintenanceOrder", "MaintenanceOrderOperation"),
    description_fields=("OperationDescription",),
    start_field="OpErlstSchedldExecStrtDte",
    end_field="OpLtstSchedldExecEndDte",
    time_format=TimeFormat.DIGIT_RUN,
    event_type="maintenanceObject",
    event_subtype="workorderOperation",
    source_system="SAP.WorkorderOperation",
    reference_fields=(MAINTENANCE_REFERENCE_FIELD,),
    metadata=MAINTENANCE_METADATA_RULE,
)
CONFIRMATION_MAPPING = EventMapping(
    kind="wo_confirmations",
    list_name="to_WorkOrderConfirmations",
    id_prefix="sap.wo.confirmation:",
    id_fields=("MaintenanceOrder", "MaintOrderConf", "MaintOrderConfCntrValue"),
    description_fields=("OperationDescription",),
    start_field="OperationConfirmedStartDate",
    end_field="OperationConfirmedEndDate",
    time_format=TimeFormat.DIGIT_RUN,
    event_type="maintenanceObject",
    event_subtype="workorderConfirmation",
    source_system="SAP.WorkorderConfirmation",
    reference_fields=(MAINTENANCE_REFERENCE_FIELD,),
    metadata=MAINTENANCE_METADATA_RULE,
)
ORDER_OBJECT_MAPPING = EventMapping(
    kind="wo_objects",
    list_name="to_WorkOrderObjects",
    id_prefix="sap.wo.object:",
    id_fields=("WorkOrder", "ObjectNumber", "ObjectItem"),
    any_kind=("ObjectItem",),
    description_fields=("NotificationDesc",),
    event_type="maintenanceObject",
    event_subtype="workorderItem",
    source_system="SAP.WorkorderObject",
    reference_fields=("FunctionalLocation", "Equipment"),
    metadata=MAINTENANCE_METADATA_RULE,
)
ORDER_HEADER_MAPPING = EventMapping(
    kind="workorders",
    id_prefix="sap.wo:",
    id_fields=("MaintenanceOrder",),
    description_fields=("MaintenanceOrderDesc",),
    start_field="MaintOrdBasicStartDate",
    end_field="MaintOrdBasicEndDate",
    time_format=TimeFormat.DIGIT_RUN,
    event_type="maintenanceObject",
    event_subtype="workorder",
    source_system="SAP.Workorder",
    reference_fields=(MAINTENANCE_REFERENCE_FIELD,),
    nested_references=(
        ListField(ORDER_OBJECT_MAPPING.list_name, "FunctionalLocation"),
        ListField(OPERATION_MAPPING.list_name, "FunctionalLocation"),
    ),
    metadata=replace(
        MAINTENANCE_METADATA_RULE,
        list_entries={
            "maintenanceOperations": ListField(
                OPERATION_MAPPING.list_name, "MaintenanceOrderOperation"
            ),
            "maintenanceConfirmations": ListField(
                CONFIRMATION_MAPPING.list_name, "MaintOrderConf"
            ),
            "maintenanceObjects": ListField(
                ORDER_OBJECT_MAPPING.list_name, "ObjectNumber"
            ),
        },
    ),
)
WORKORDER_MAPPINGS = (
    ORDER_HEADER_MAPPING,
    OPERATION_MAPPING,
    CONFIRMATION_MAPPING,
    ORDER_OBJECT_MAPPING,
)

# Weather service.

FEED_ITEMS = RawTable("met", "met-alerts-rss-items")
ALERTS = RawTable("met", "met-alerts-cap-items")
ALERT_DOCUMENTS = RawTable("met", "met-alerts-cap-documents")
PLACES = RawTable("met", "locations")
WEATHER_DATA_SET = "ds:src002:met"
FEED_WATERMARK_KEY = "statestore:rss-met-alerts"
ALERT_WATERMARK_KEY = "statestore:met-alerts-pipeline"
ALERT_LANGUAGE = "en-GB"
PLACE_LABEL = "label:location"

ALERT_MAPPING = EventMapping(
    kind="alerts",
    id_prefix="met-cap-id:",
    description_fields=("headline", "description"),
    start_field="effective",
    end_field="expires",
    time_format=TimeFormat.OFFSET_DATE_TIME,
    strict_times=True,
    event_type="Met Alert",
    subtype_field="event",
    source_system="Met Norway",
    metadata=MetadataRule(origin_key=ORIGIN_KEY, source_time_key=SOURCE_TIME_KEY),
)
PLACE_RECORD_TYPE = RecordType(
    kind="places", id_prefix="location:", other_mandatory=("name",)
)

# Engineering documents: filters for piping diagrams and for the assets they can reference.

DOCUMENT_DATA_SET = "dataset:d2-lci-files"
DIAGRAM_MIME_TYPE = "application/pdf"
DIAGRAM_METADATA = {"DOCUMENT TYPE CODE": "XB"}
TAG_DATA_SET = "dataset:aveva-net-assets"
TAG_METADATA = {"FACILITY": "ULA"}
INTERACTIVE_DATA_SET = "dataset:d2-interactive-pnids"


def format_iso_timestamp(timestamp: datetime) -> str:
    """A moment like ``2024-07-01T00:00:00Z``, with milliseconds only if there are any."""
    precision = "milliseconds" if timestamp.microsecond >= 1000 else "seconds"
    return (
        timestamp.astimezone(UTC).isoformat(timespec=precision).replace("+00:00", "Z")
    )


def with_run_metadata(mapping: EventMapping, run_time: datetime) -> EventMapping:
    """Return a copy of the mapping that adds the pipeline run time to each event's metadata."""
    constants = {
        **mapping.metadata.constants,
        "pipelineLastUpdatedTime": format_iso_timestamp(run_time),
    }
    return replace(mapping, metadata=replace(mapping.metadata, constants=constants))
