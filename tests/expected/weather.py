"""Expected results for the weather alert and location jobs."""

import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

from tests.expected.common import (
    ALERTS,
    EPOCH,
    JsonNumber,
    as_text,
    index_assets_by_name,
    find_connected_components,
    current,
    data_set_id,
    get_metadata_value,
    group_by_key,
    labelled,
    extract_number,
    member,
    format_metadata,
    string,
)
from tests.expected.extracts import (
    get_child_text,
    children,
    extract_new_alerts,
    extract_feed_rows,
    upsert_raw_rows,
    xml_root,
)
from tests.expected.plant_log import build_lineage_metadata


def iso_to_epoch_millis(text):
    if text is None:
        return None
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:[\d:.]+(Z|[+-][\d:]+)", text):
        raise ValueError(text)
    return (datetime.fromisoformat(text) - EPOCH) // timedelta(milliseconds=1)


def parse_valid_alerts(tables):
    for row in current(tables, ALERTS):
        try:
            interval = [
                iso_to_epoch_millis(string(row.fields, name))
                for name in ("effective", "expires")
            ]
        except ValueError:
            continue
        description = " - ".join(
            string(row.fields, name) or "" for name in ("headline", "description")
        )
        yield row, ("met-cap-id:" + row.row_key, description, *interval)


def alert_raw_to_events(tables):
    for row, core_fields in parse_valid_alerts(tables):
        metadata = {
            name: as_text(value) for name, value in row.fields.items()
        } | build_lineage_metadata(row)
        classification = "Met Alert", string(row.fields, "event"), "Met Norway"
        yield *core_fields, *classification, data_set_id(
            tables, "ds:src002:met"
        ), format_metadata(metadata)


def weather_alerts_end_to_end(tables):
    tables = upsert_raw_rows(tables, extract_feed_rows(tables))
    for row, core_fields in parse_valid_alerts(
        upsert_raw_rows(tables, extract_new_alerts(tables))
    ):
        origin = "extracted" if row.age[0] else "stored"
        yield *core_fields, string(row.fields, "event"), string(
            row.fields, "source:uri"
        ), origin


def places_to_assets(tables):
    existing_ids = {asset.external_id for asset in tables.assets}
    for row in current(tables, ("met", "locations")):
        if (name := string(row.fields, "name")) is not None:
            coords = member(row.fields.get("geometry"), "coordinates")
            is_valid = isinstance(coords, list) and list(map(type, coords)) == [
                JsonNumber,
                JsonNumber,
            ]
            position = (
                [float(number.written) for number in coords]
                if is_valid
                else [None, None]
            )
            external_id = "location:" + row.row_key
            action = "update" if external_id in existing_ids else "insert"
            feature = string(row.fields, "feature")
            data_set = data_set_id(tables, "ds:src002:met")
            yield external_id, name, feature, *position, data_set, action


def alerts_link_by_area_name(tables):
    places = index_assets_by_name(labelled(tables.assets, {"label:location"}))
    for row in current(tables, ALERTS):
        area = string(row.fields.get("area"), "areaDesc")
        place = places.get(area)
        link = (place.asset_id, place.external_id) if place else (None, None)
        yield "met-cap-id:" + row.row_key, area, *link


def degrees(text):
    return extract_number(r"(-?\d+(?:\.\d+)?)", text, float)


def is_point_in_polygon(ring, point):
    """Test containment by ray casting: a northward ray must cross an odd number of edges."""
    y, x = point
    edges = [(a, b) for a, b in pairwise(ring) if (a[1] > x) != (b[1] > x)]
    return (
        sum(y < ay + (x - ax) / (bx - ax) * (by - ay) for (ay, ax), (by, bx) in edges)
        % 2
        == 1
    )


def alerts_link_by_polygon(tables):
    places = [
        (
            place,
            (
                degrees(get_metadata_value(place, "latitude")),
                degrees(get_metadata_value(place, "longitude")),
            ),
        )
        for place in labelled(tables.assets, {"label:location"})
    ]
    for row in current(tables, ALERTS):
        coord_pairs = (string(row.fields.get("area"), "polygon") or "").split()
        ring = [tuple(map(degrees, pair.split(","))) for pair in coord_pairs]
        if (
            len(ring) < 4
            or ring[0] != ring[-1]
            or any(len(p) != 2 or None in p for p in ring)
        ):
            continue
        for place, point in places:
            if None not in point and is_point_in_polygon(ring, point):
                severity = string(row.fields, "severity")
                yield "met-cap-id:" + row.row_key, place.asset_id, place.asset_name, severity


def get_latest_documents(tables):
    fetches = sorted(
        tables.cap_fetches, key=lambda fetch: (fetch.fetched_time, fetch.fetch_id)
    )
    roots_by_id = {
        get_child_text(root, "identifier"): root for root in map(xml_root, fetches)
    }
    return {identifier: root for identifier, root in roots_by_id.items() if identifier}


def cap_parameters(tables):
    for identifier, root in get_latest_documents(tables).items():
        for info_pos, info in enumerate(children(root, "info")):
            for position, parameter in enumerate(children(info, "parameter")):
                values = get_child_text(parameter, "valueName"), get_child_text(
                    parameter, "value"
                )
                yield identifier, info_pos, position, get_child_text(
                    info, "language"
                ), *values


def alert_update_chains(tables):
    alerts = get_latest_documents(tables)
    edges = [
        (identifier, reference.split(",")[1])
        for identifier, root in alerts.items()
        for reference in (get_child_text(root, "references") or "").split()
        if reference.count(",") == 2
    ]
    chain_ids = find_connected_components(alerts, edges)
    sizes = Counter(chain_ids[identifier] for identifier in alerts)
    superseded = {earlier for later, earlier in edges if earlier != later}
    for alert_id, root in alerts.items():
        yield alert_id, get_child_text(root, "msgType"), chain_ids[alert_id], sizes[
            chain_ids[alert_id]
        ], alert_id in superseded


def place_alert_exposure(tables):
    intervals = {
        alert_id: (start, end)
        for alert_id, _, start, end, *_ in alert_raw_to_events(tables)
    }
    intervals = {
        alert_id: span
        for alert_id, span in intervals.items()
        if None not in span and span[0] < span[1]
    }
    valid_links = (
        link for link in alerts_link_by_polygon(tables) if link[0] in intervals
    )
    for place, alerts in group_by_key(valid_links, lambda link: link[1:3]).items():
        merged = []
        for start, end in sorted(intervals[alert[0]] for alert in alerts):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        yield *place, len(alerts), len(merged), sum(
            end - start for start, end in merged
        )


class WktMatcher:
    """Matches any well-known text (WKT) string with the given geometry type and coordinates."""

    def __init__(self, kind, positions):
        self.kind = kind
        self.numbers = [coord for position in positions for coord in position]

    def __eq__(self, text):
        depth = 1 if self.kind == "POINT" else 2
        match = re.fullmatch(rf"{self.kind} *\({{{depth}}}([^()]*)\){{{depth}}}", text)
        return list(map(float, re.split("[ ,]+", match[1]))) == self.numbers


def weather_geo_features(tables):
    geometries = [
        (row[0], "POINT", row[1], None, None, [row[3:5]])
        for row in places_to_assets(tables)
    ]
    for row, (external_id, *event_fields) in parse_valid_alerts(tables):
        coord_pairs = (string(row.fields.get("area"), "polygon") or "").split()
        ring = [tuple(map(degrees, pair.split(",")))[::-1] for pair in coord_pairs]
        if len(ring) >= 4 and ring[0] == ring[-1]:
            geometries.append((external_id, "POLYGON", *event_fields, ring))
    for *feature, ring in geometries:
        if all(
            len(p) == 2 and None not in p and abs(p[0]) <= 180 and abs(p[1]) <= 90
            for p in ring
        ):
            bbox = [agg(axis) for axis in zip(*ring, strict=True) for agg in (min, max)]
            yield *feature, WktMatcher(feature[1], ring), len(ring), *bbox
