"""Expected results for the asset hierarchy queries."""

from collections import Counter, defaultdict

from tests.expected.common import (
    MAINTENANCE_LABELS,
    Row,
    as_text,
    max_by_key,
    current,
    get_metadata_value,
    first,
    group_by_key,
    join_non_null,
    labelled,
    links,
    extract_number,
    millis_to_datetime,
    blank_to_none,
    format_metadata,
    string,
    get_ancestor_chain,
)
from tests.expected.raw_store import REQUIRED_FIELDS, failures

UNASSIGNED = "synthetic:unassignedEquipmentRoot"
CENTERS = "synthetic:workCenterRoot"
# Per raw table: id prefix, source system, label, parent field and default parent.
ASSET_KINDS = {
    "functional-location": (
        "sap.floc:",
        "SAP.Floc",
        "label:functional-location",
        "Superiorfunctionallocation",
        None,
    ),
    "equipment": (
        "sap.eq:",
        "SAP.Equipment",
        "label:equipment",
        "Parentreference",
        UNASSIGNED,
    ),
    "workcenter": (
        "sap.workcenter:",
        "SAP.WorkCenter",
        "label:work-center",
        None,
        CENTERS,
    ),
}


def readable(text):
    epoch_ms = extract_number(r"/Date\((\d{12,})\)/", text)
    if epoch_ms is None or epoch_ms > 253_402_300_799_999:
        return text
    fraction = f".{epoch_ms % 1000:03}" if epoch_ms % 1000 else ""
    return f"{millis_to_datetime(epoch_ms):%Y-%m-%dT%H:%M:%S}{fraction}Z"


def build_maintenance_metadata(fields, table):
    metadata_keys = (
        key for key in fields if key != "__metadata" and not key.startswith("to_")
    )
    return {key: readable(as_text(fields[key])) for key in metadata_keys} | {
        "sourceTableRaw": table
    }


def map_raw_to_assets(tables):
    defined_labels = {label.external_id for label in tables.label_defs}
    for table, (
        prefix,
        source_system,
        label,
        parent_field,
        default_parent,
    ) in ASSET_KINDS.items():
        required_fields = REQUIRED_FIELDS["sap-extract", table]
        for row in current(tables, ("sap-extract", table)):
            if not list(failures(row.fields, required_fields)):
                source_id, name, description = (
                    [row.fields[field] for field in required_fields] * 3
                )[:3]
                parent = blank_to_none(string(row.fields, parent_field))
                yield Row(
                    external_id=prefix + source_id,
                    parent_external_id=(
                        "sap.floc:" + parent if parent else default_parent
                    ),
                    asset_name=name,
                    description=description,
                    source_system=source_system,
                    label_refs=[label] if label in defined_labels else [],
                    metadata=build_maintenance_metadata(row.fields, table),
                    age=row.age,
                )
    for root, name in ((UNASSIGNED, "Unassigned equipment"), (CENTERS, "Work centers")):
        yield Row(
            external_id=root,
            parent_external_id=None,
            asset_name=name,
            description=f"Synthetic root node for {name.lower()}.",
            source_system="assetPipeline",
            label_refs=[],
            metadata={},
            age=(),
        )


def by_external_id(assets):
    return max_by_key(assets, lambda asset: asset.external_id)


def build_parent_map(assets):
    return {
        external_id: asset.parent_external_id for external_id, asset in assets.items()
    }


def find_root(parents, node):
    top_ancestor = get_ancestor_chain(parents, node)[-1]
    return top_ancestor if parents[top_ancestor] is None else None


def get_core_attributes(asset):
    return (
        asset.parent_external_id,
        asset.asset_name,
        asset.description,
        asset.source_system,
    )


def asset_records(tables):
    for external_id, asset in by_external_id(map_raw_to_assets(tables)).items():
        yield external_id, *get_core_attributes(asset), first(
            asset.label_refs
        ), format_metadata(asset.metadata)


def asset_hierarchy_sync(tables):
    def get_comparison_key(asset):
        metadata = {key: value or "" for key, value in (asset.metadata or {}).items()}
        return (
            get_core_attributes(asset),
            set(asset.label_refs or ()) - {None},
            metadata,
        )

    incoming = by_external_id(map_raw_to_assets(tables))
    stored = by_external_id(tables.assets)
    incoming_parents = build_parent_map(incoming)
    stored_parents = build_parent_map(stored)
    for external_id, asset in (stored | incoming).items():
        if external_id not in incoming:
            root = find_root(stored_parents, external_id)
            action = (
                "delete"
                if root in incoming and incoming_parents[root] is None
                else "keep"
            )
        elif find_root(incoming_parents, external_id) is None:
            action = "rejected"
        elif external_id not in stored:
            action = "insert"
        else:
            action = (
                "unchanged"
                if get_comparison_key(asset) == get_comparison_key(stored[external_id])
                else "update"
            )
        yield external_id, action, asset.parent_external_id, asset.asset_name


def tree_problems(parents):
    def validate_node(node):
        if parents[node] == node:
            return "self_parent"
        if parents[node] is not None and parents[node] not in parents:
            return "dangling_parent"
        return (
            "cycle" if parents[get_ancestor_chain(parents, node)[-1]] == node else None
        )

    node_errors = {node: validate_node(node) for node in parents}
    for node, parent in parents.items():
        cause = next(
            (
                ancestor
                for ancestor in get_ancestor_chain(parents, node)
                if node_errors[ancestor]
            ),
            None,
        )
        if node_errors[node]:
            yield node, node_errors[node], parent, None
        elif cause is not None:
            yield node, "stranded", parent, cause


def hierarchy_validation(tables):
    assets = list(map_raw_to_assets(tables))
    parents = build_parent_map(by_external_id(assets))
    yield from tree_problems(parents)
    for external_id, count in Counter(asset.external_id for asset in assets).items():
        if count > 1:
            yield external_id, "duplicate_id", parents[external_id], None


def location_object_lookup(tables):
    field_names = "Maintobjectinternalid", "Functionallocation"
    rows = current(tables, ("sap-extract", "functional-location"))
    rows = [row for row in rows if all(name in row.fields for name in field_names)]
    for key, group in group_by_key(
        rows, lambda row: string(row.fields, field_names[0]) or ""
    ).items():
        latest = max(group, key=lambda row: row.age)
        yield key, string(latest.fields, field_names[1]) or "", len(group), len(
            group
        ) > 1


def asset_label_check(tables):
    defined_labels = {label.external_id for label in tables.label_defs}
    for asset in tables.assets:
        if labels := set(asset.label_refs or ()) - {None}:
            known = join_non_null(sorted(labels & defined_labels))
            dropped = join_non_null(sorted(labels - defined_labels))
            yield asset.asset_id, known, dropped, bool(
                labels & defined_labels & MAINTENANCE_LABELS
            )


def lines(tables):
    """Map each stored asset id to its ancestor chain, starting with the asset itself."""
    assets = by_external_id(tables.assets)
    parents = build_parent_map(assets)
    return {
        a.asset_id: [
            assets[node] for node in get_ancestor_chain(parents, a.external_id)
        ]
        for a in tables.assets
    }


def hierarchy_roots_and_paths(tables):
    for chain in lines(tables).values():
        path = "/".join(asset.asset_name for asset in reversed(chain))
        path_info = chain[-1].external_id, len(chain) - 1, path
        yield chain[0].external_id, *(
            path_info if chain[-1].parent_external_id is None else [None] * 3
        )


def asset_ancestor_pairs(tables):
    for asset_id, chain in lines(tables).items():
        for distance, ancestor in enumerate(chain[1:], 1):
            yield asset_id, ancestor.asset_id, distance


def subtree_event_rollup(tables):
    ancestor_chains = lines(tables)
    subtree_sizes = Counter(
        asset.asset_id for chain in ancestor_chains.values() for asset in chain
    )
    direct_event_counts = Counter(
        asset_id for event in tables.clean_events for asset_id in links(event)
    )
    start_times = defaultdict(dict)
    for event in tables.clean_events:
        for asset_id in links(event):
            for asset in ancestor_chains.get(asset_id, ()):
                start_times[asset.asset_id][event.event_id] = event.start_time
    for asset_id, size in subtree_sizes.items():
        latest_start = max(set(start_times[asset_id].values()) - {None}, default=None)
        yield asset_id, size, direct_event_counts[asset_id], len(
            start_times[asset_id]
        ), latest_start


def inherited_work_center(tables):
    ancestor_chains = lines(tables)
    for asset in labelled(tables.assets, MAINTENANCE_LABELS):
        work_centers = [
            (
                get_metadata_value(ancestor, "MainWorkCenter"),
                ancestor.external_id,
                distance,
            )
            for distance, ancestor in enumerate(ancestor_chains[asset.asset_id])
            if blank_to_none(get_metadata_value(ancestor, "MainWorkCenter"))
        ]
        yield asset.external_id, *(first(work_centers) or [None] * 3)


def hierarchy_delete_impact(tables):
    ids_to_delete = {
        external_id
        for external_id, action, *_ in asset_hierarchy_sync(tables)
        if action == "delete"
    }
    for asset in tables.assets:
        if asset.external_id in ids_to_delete:
            stores = tables.clean_events, tables.stored_files
            counts = (
                sum(asset.asset_id in links(record) for record in store)
                for store in stores
            )
            yield asset.asset_id, asset.external_id, asset.asset_name, *counts
