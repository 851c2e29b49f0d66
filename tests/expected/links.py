"""Expected results for the asset linking queries."""

import re
from collections import Counter
from os.path import commonprefix

from tests.expected.common import (
    LOG,
    LOG_REFERENCE_FIELD,
    MAINTENANCE_LABELS,
    NOTIFICATIONS,
    WORKORDERS,
    max_by_key,
    index_assets_by_name,
    changed,
    current,
    get_metadata_value,
    first,
    group_by_key,
    hits,
    join_non_null,
    labelled,
    links,
    millis_to_datetime,
    blank_to_none,
    string,
)


def namesakes(assets):
    return Counter(asset.asset_name for asset in assets)


def asset_lookup_newest(tables):
    name_counts = namesakes(tables.assets)
    for name, asset in index_assets_by_name(tables.assets).items():
        yield name, asset.asset_id, asset.external_id, asset.last_updated_time, name_counts[
            name
        ]


def asset_name_conflicts(tables):
    lookups = {
        "all": tables.assets,
        "maintenance": labelled(tables.assets, MAINTENANCE_LABELS),
    }
    for lookup, assets in lookups.items():
        name_counts = namesakes(assets)
        latest_by_name = index_assets_by_name(assets)
        for asset in assets:
            if (count := name_counts[asset.asset_name]) > 1:
                is_latest = latest_by_name[asset.asset_name] is asset
                yield lookup, asset.asset_id, asset.asset_name, asset.external_id, count, is_latest


def relink_stored_events(tables):
    lookup = index_assets_by_name(tables.assets)
    for event in tables.clean_events:
        if (reference := get_metadata_value(event, LOG_REFERENCE_FIELD)) is not None:
            matched_id = first(hits(lookup, reference))
            asset_ids = event.asset_ids or []
            outcome = "already_linked" if matched_id in asset_ids else "added"
            outcome = "unmatched" if matched_id is None else outcome
            asset_ids = [*asset_ids, matched_id] if outcome == "added" else asset_ids
            yield event.event_id, reference, matched_id, outcome, join_non_null(
                asset_ids
            )


def dangling_asset_links(tables):
    known_ids = {asset.asset_id for asset in tables.assets}
    for record_type, records in (
        ("event", tables.clean_events),
        ("file", tables.stored_files),
    ):
        for record in records:
            record_id = getattr(record, f"{record_type}_id")
            valid_count = len(links(record) & known_ids)
            for missing_id in links(record) - known_ids:
                yield record_type, record_id, missing_id, record.external_id, valid_count


def get_asset_reference_rows(tables):
    maintenance_name_counts = namesakes(labelled(tables.assets, MAINTENANCE_LABELS))
    for table in (LOG, NOTIFICATIONS, WORKORDERS):
        field = LOG_REFERENCE_FIELD if table == LOG else "TechnicalObjectLabel"
        name_counts = (
            namesakes(tables.assets) if table == LOG else maintenance_name_counts
        )
        for row in current(tables, table):
            reference = blank_to_none(string(row.fields, field))
            yield changed(row, reference=reference, matches=name_counts[reference])


def link_coverage_report(tables):
    def get_table_month_key(row):
        return row.raw_table, f"{millis_to_datetime(row.last_updated_time):%Y-%m}"

    for key, rows in group_by_key(
        get_asset_reference_rows(tables), get_table_month_key
    ).items():
        match_buckets = Counter(
            min(row.matches, 2) if row.reference else None for row in rows
        )
        counts = [match_buckets[bucket] for bucket in (None, 0, 1, 2)]
        yield *key, len(rows), *counts, sum(counts[2:]) / len(rows)


def unmatched_references(tables):
    name_counts = namesakes(tables.assets)
    unmatched = (
        row
        for row in get_asset_reference_rows(tables)
        if row.reference and not row.matches
    )
    for key, rows in group_by_key(
        unmatched, lambda row: (row.raw_table, row.reference)
    ).items():
        timestamps = [row.last_updated_time for row in rows]
        example_key = min(row.row_key for row in rows)
        yield *key, len(rows), min(timestamps), max(timestamps), example_key, key[
            1
        ] in name_counts


def normalize_reference(text):
    text = text.strip(" ").encode().upper().decode()
    return str(int(text)) if re.fullmatch("[0-9]+", text) else text


def link_normalized_references(tables):
    assets = labelled(tables.assets, MAINTENANCE_LABELS)
    exact_lookup = index_assets_by_name(assets)
    normalized_lookup = max_by_key(assets, lambda a: normalize_reference(a.asset_name))
    for row in current(tables, NOTIFICATIONS):
        if reference := blank_to_none(string(row.fields, "TechnicalObjectLabel")):
            matches = [
                ("exact", asset_id) for asset_id in hits(exact_lookup, reference)
            ]
            matches += [
                ("normalized", asset_id)
                for asset_id in hits(normalized_lookup, normalize_reference(reference))
            ]
            yield row.row_key, reference, *(first(matches) or ("none", None))


def is_one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def link_suggestions_one_edit(tables):
    lookup = index_assets_by_name(tables.assets)
    references = (
        blank_to_none(string(row.fields, LOG_REFERENCE_FIELD))
        for row in current(tables, LOG)
    )
    for reference, count in Counter(references).items():
        if reference and reference not in lookup:
            candidates = [
                asset
                for name, asset in lookup.items()
                if is_one_edit_apart(name, reference)
            ]
            latest = max(candidates, key=lambda asset: asset.age, default=None)
            suggestion = (
                (latest.asset_id, latest.asset_name) if latest else (None, None)
            )
            yield reference, count, len(candidates), *suggestion
