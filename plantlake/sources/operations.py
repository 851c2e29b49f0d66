"""Reader for the operations nested in raw work orders, with planned and confirmed hours."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantlake import mappings
from plantlake.functions.text import parse_decimal
from plantlake.functions.times import parse_odata_date
from plantlake.lake import Lake
from plantlake.operators.columns import string_field
from plantlake.operators.records import is_accepted, deduplicate_records, read_records
from plantlake.sources.raw import read_current
from plantlake.tables import RawTable


def read_operations(lake: Lake, source: RawTable = mappings.WORKORDERS) -> DataFrame:
    """Return one row per operation event. Malformed hours and start times become null."""
    records = read_records(
        read_current(lake, source), [mappings.OPERATION_MAPPING]
    ).filter(is_accepted())
    columns = {
        "order_number": string_field("MaintenanceOrder"),
        "description": string_field("OperationDescription"),
        "work_center": string_field("WorkCenter"),
        "start_time": parse_odata_date(
            string_field(mappings.OPERATION_MAPPING.start_field)
        ),
        "planned_hours": parse_decimal(string_field("ForecastedWorkQty"), signed=False),
        "confirmed_hours": parse_decimal(
            string_field("ConfirmationTotalQuantity"), signed=False
        ),
    }
    return deduplicate_records(records.withColumns(columns).drop("fields", "lists"))
