"""Expected results for the queries that extract landed REST, RSS and CAP responses."""

from xml.etree import ElementTree

from tests.expected.common import (
    ALERTS,
    FEED_ITEMS,
    JsonText,
    JsonNumber,
    Row,
    as_text,
    max_by_key,
    changed,
    compact,
    current,
    distinct,
    group_by_key,
    get_high_watermark,
    member,
    parse_json,
    raw_key,
    string,
)

KEY_FIELDS = {
    "functional-location": ("Mandt", "Functionallocation"),
    "equipment": ("Mandt", "Equipment"),
    "notification": ("Mandt", "MaintenanceNotification"),
    "workorder": ("Mandt", "MaintenanceOrder"),
    "workcenter": ("WorkCenterInternalID",),
}


def succeeded(response):
    return 200 <= (response.http_status or 0) <= 299


def xml_root(response):
    if not succeeded(response):
        return None
    try:
        return ElementTree.fromstring((response.body or "").encode())
    except ElementTree.ParseError:
        return None


def children(element, tag):
    return [] if element is None else element.findall("{*}" + tag)


def get_child_text(element, tag):
    matches = children(element, tag)
    return (matches[-1].text or "") if matches else None


def get_trimmed_child_text(element, tag):
    return (get_child_text(element, tag) or "").strip() or None


def parse_rss_channels(poll):
    root = xml_root(poll)
    return (
        children(root, "channel")
        if root is not None and root.tag.endswith("rss")
        else []
    )


def parse_feed_items(poll):
    return [
        item
        for channel in parse_rss_channels(poll)
        for item in children(channel, "item")
    ]


def rest_records(response):
    """Return the records in a REST response, or a rejection reason if it is invalid."""
    try:
        records = member(member(parse_json(response.body or ""), "d"), "results")
    except ValueError:
        return "malformed"
    records = [records] if isinstance(records, dict) else records
    is_object_list = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return (
        records
        if is_object_list and response.raw_table in KEY_FIELDS
        else "bad_payload"
    )


def format_key_part(record, field):
    if field not in record or isinstance(record[field], dict | list):
        return ""
    return "extractorDefaultKey" if record[field] is None else as_text(record[field])


def extract_rest_rows(tables):
    for response in filter(succeeded, distinct(tables.rest_responses, "response_id")):
        records = rest_records(response)
        for position, record in enumerate(records if isinstance(records, list) else ()):
            key_parts = tuple(
                format_key_part(record, field)
                for field in KEY_FIELDS[response.raw_table]
            )
            yield Row(
                raw_db="sap-extract",
                raw_table=response.raw_table,
                row_key="".join(key_parts),
                parts=key_parts,
                fields=record,
                last_updated_time=response.fetched_time,
                age=(1, response.fetched_time, response.response_id, position),
            )


def upsert_raw_rows(tables, rows):
    latest_by_key = max_by_key(rows, raw_key)
    unchanged_rows = [
        write for write in tables.raw_rows if raw_key(write) not in latest_by_key
    ]
    return changed(tables, raw_rows=unchanged_rows + list(latest_by_key.values()))


def rest_extract_to_raw(tables):
    return [
        (
            row.raw_table,
            row.row_key,
            JsonText(compact(row.fields)),
            *row.age[2:],
            row.age[1],
        )
        for row in max_by_key(extract_rest_rows(tables), raw_key).values()
    ]


def row_key_collisions(tables):
    for (_, table, key), rows in group_by_key(
        extract_rest_rows(tables), raw_key
    ).items():
        ids = [row.fields.get(KEY_FIELDS[table][-1]) for row in rows]
        missing_id_count = sum(
            value is None or isinstance(value, dict | list) for value in ids
        )
        distinct_key_count = len({row.parts for row in rows})
        if distinct_key_count > 1 or missing_id_count:
            yield table, key, len(rows), distinct_key_count, missing_id_count


def extract_feed_rows(tables):
    tags = ("title", "description", "link", "author", "category", "pubDate")
    for poll in tables.feed_polls:
        for position, item in enumerate(parse_feed_items(poll)):
            if guid := get_trimmed_child_text(item, "guid"):
                yield Row(
                    raw_db=FEED_ITEMS[0],
                    raw_table=FEED_ITEMS[1],
                    row_key=guid,
                    fields={tag: get_trimmed_child_text(item, tag) for tag in tags},
                    last_updated_time=poll.fetched_time,
                    age=(1, poll.fetched_time, poll.poll_id, position),
                )


def rss_extract_to_raw(tables):
    rows = max_by_key(extract_feed_rows(tables), raw_key).values()
    return [(row.row_key, *row.fields.values(), row.last_updated_time) for row in rows]


def group_items_by_link(tables, time_filter=lambda updated_time: True):
    items = (
        item
        for item in current(tables, FEED_ITEMS)
        if time_filter(item.last_updated_time)
    )
    groups = group_by_key(items, lambda item: string(item.fields, "link"))
    groups.pop(None, None)
    return groups


def is_alert(root):
    return bool(get_child_text(root, "identifier")) and len(children(root, "info")) >= 2


def extract_new_alerts(tables):
    watermark = get_high_watermark(tables, "statestore:rss-met-alerts")
    return extract_alerts_from_links(
        tables,
        group_items_by_link(tables, lambda updated_time: updated_time > watermark),
    )


def extract_alerts_from_links(tables, items_by_link):
    latest_fetches = max_by_key(
        filter(succeeded, tables.cap_fetches),
        lambda f: f.url,
        lambda f: (f.fetched_time, f.fetch_id),
    )
    for link, items in items_by_link.items():
        root = xml_root(latest_fetches[link]) if link in latest_fetches else None
        if not is_alert(root):
            continue
        updated_time = max(item.last_updated_time for item in items)
        fields = {
            "source:uri": link,
            "source:lastUpdatedTime": JsonNumber(str(updated_time)),
        }
        for info in children(root, "info"):
            if (get_child_text(info, "language") or "").lower() == "en-gb":
                fields |= {child.tag.split("}")[-1]: child.text or "" for child in info}
                for area in children(info, "area"):
                    fields["area"] = {"areaDesc": get_child_text(area, "areaDesc")}
        yield Row(
            raw_db=ALERTS[0],
            raw_table=ALERTS[1],
            row_key=get_child_text(root, "identifier"),
            fields=fields,
            last_updated_time=latest_fetches[link].fetched_time,
            age=(1, updated_time, latest_fetches[link].fetch_id, 0),
        )


def cap_extract_incremental(tables):
    return build_alert_rows(extract_new_alerts(tables))


def build_alert_rows(alerts):
    field_names = (
        "event",
        "severity",
        "headline",
        "description",
        "effective",
        "expires",
        "web",
    )
    for row in max_by_key(alerts, raw_key).values():
        area = string(row.fields.get("area"), "areaDesc")
        yield row.row_key, row.fields["source:uri"], row.age[1], *map(
            row.fields.get, field_names
        ), area


def response_quarantine(tables):
    def validate_xml(response, has_valid_payload):
        return (
            "malformed"
            if xml_root(response) is None
            else None if has_valid_payload else "bad_payload"
        )

    validators = {
        "rest_responses": ("response_id", rest_records),
        "feed_polls": (
            "poll_id",
            lambda poll: validate_xml(poll, parse_rss_channels(poll)),
        ),
        "cap_fetches": (
            "fetch_id",
            lambda fetch: validate_xml(fetch, is_alert(xml_root(fetch))),
        ),
    }
    for source_table, (id_column, validate) in validators.items():
        for row in distinct(getattr(tables, source_table), id_column):
            http_failure = "no_response" if row.http_status is None else "http_error"
            reason = validate(row) if succeeded(row) else http_failure
            if isinstance(reason, str):
                landed_id = getattr(row, id_column)
                yield source_table, landed_id, row.url, row.fetched_time, row.http_status, reason


def rss_link_conflicts(tables):
    for link, items in group_items_by_link(tables).items():
        if len(items) > 1:
            earliest, *_, latest = sorted(items, key=lambda item: item.age)
            time_range = earliest.last_updated_time, latest.last_updated_time
            yield link, len(items), *time_range, latest.row_key


def cap_retry_backlog(tables):
    watermark = get_high_watermark(tables, "statestore:rss-met-alerts")
    stored_links = {
        string(alert.fields, "source:uri") for alert in current(tables, ALERTS)
    }
    fetches_by_url = group_by_key(
        distinct(tables.cap_fetches, "fetch_id"), lambda fetch: fetch.url
    )
    for link, items in group_items_by_link(
        tables, lambda updated_time: updated_time <= watermark
    ).items():
        if link not in stored_links:
            attempts = sorted(
                fetches_by_url[link],
                key=lambda fetch: (fetch.fetched_time, fetch.fetch_id),
            )
            updated_time = max(item.last_updated_time for item in items)
            last_status = attempts[-1].http_status if attempts else None
            yield link, updated_time, len(attempts), last_status, any(
                map(succeeded, attempts)
            )


def cap_backlog_recovery(tables):
    backlog = {
        link: [Row(last_updated_time=updated_time)]
        for link, updated_time, *_ in cap_retry_backlog(tables)
    }
    stored_keys = {alert.row_key for alert in current(tables, ALERTS)}
    return build_alert_rows(
        alert
        for alert in extract_alerts_from_links(tables, backlog)
        if alert.row_key not in stored_keys
    )


def flatten_xml(element, path):
    members = [*element.attrib.items(), *((child.tag, child) for child in element)]
    direct_text = (element.text or "") + "".join(child.tail or "" for child in element)
    if not members:
        yield path, direct_text
    elif direct_text.strip():
        yield f"{path}/", direct_text
    for name, group in group_by_key(
        members, lambda pair: pair[0].split("}")[-1]
    ).items():
        for index, (_, value) in enumerate(group):
            child_path = (
                f"{path}/{name}/{index}" if len(group) > 1 else f"{path}/{name}"
            )
            yield from (
                [(child_path, value)]
                if isinstance(value, str)
                else flatten_xml(value, child_path)
            )


def xml_documents_to_raw(tables):
    latest_by_key = {}
    for fetch in sorted(
        tables.cap_fetches, key=lambda fetch: (fetch.fetched_time, fetch.fetch_id)
    ):
        fields = (
            {} if (root := xml_root(fetch)) is None else dict(flatten_xml(root, ""))
        )
        if fields.get("/identifier"):
            latest_by_key[fields["/identifier"]] = fields, fetch.fetch_id
    return [
        (key, *entry, fetch_id)
        for key, (fields, fetch_id) in latest_by_key.items()
        for entry in fields.items()
    ]
