"""Expected results for the piping diagram (P&ID) queries."""

import re
from collections import Counter

from tests.expected.common import (
    max_by_key,
    changed,
    find_connected_components,
    data_set_id,
    get_metadata_value,
    first,
    group_by_key,
    join_non_null,
    links,
    format_metadata,
)

SOURCE_ID_KEY = "contextInteractivePnIdSourceDocExtId"
SOURCE_UPLOAD_TIME_KEY = "contextInteractivePnIdSourceDocUploadedTime"
EXCLUDED_METADATA_KEYS = (
    "content:dos_extension",
    "content:object_name",
    "content:r_object_id",
    "files:name",
)


def filter_by_data_set(tables, records, external_id):
    target_id = data_set_id(tables, external_id)
    return [record for record in records if record.data_set_id == target_id]


def tokens(text):
    chars = (
        c if c.isalpha() or c.isdecimal() or c in "-_" else " " for c in text or ""
    )
    return tuple("".join(chars).split())


def verdict(file):
    if len(file.file_bytes or b"") > 52_428_800:
        return "too_large"
    if not (file.file_bytes or b"").startswith(b"%PDF-"):
        return "not_pdf"
    if file.page_count is None:
        return "unreadable"
    return "too_many_pages" if file.page_count > 50 else "valid"


def candidates(tables):
    return [
        file
        for file in filter_by_data_set(
            tables, tables.stored_files, "dataset:d2-lci-files"
        )
        if file.mime_type == "application/pdf"
        and get_metadata_value(file, "DOCUMENT TYPE CODE") == "XB"
    ]


def valid(tables):
    return [file for file in candidates(tables) if verdict(file) == "valid"]


def pages(tables):
    for file in valid(tables):
        for page, text in enumerate(file.page_texts or (), 1):
            yield file.file_id, page, tokens(text)


def upload(file):
    return str(-1 if file.uploaded_time is None else file.uploaded_time)


def diagram_candidate_check(tables):
    for file in candidates(tables):
        size = None if file.file_bytes is None else len(file.file_bytes)
        yield file.file_id, file.external_id, size, file.page_count, verdict(file)


def diagram_pdf_parse_check(tables):
    """Validate PDFs from raw bytes. Assumes simple test files with no unused page objects."""
    for file in candidates(tables):
        content = file.file_bytes or b""
        is_complete = content.startswith(b"%PDF-") and content.rstrip().endswith(
            b"%%EOF"
        )
        page_count = (
            len(re.findall(rb"/Type\s*/Page\b", content)) if is_complete else None
        )
        size = None if file.file_bytes is None else len(content)
        parse_result = (
            page_count,
            is_complete,
            verdict(changed(file, page_count=page_count)),
        )
        yield file.file_id, file.external_id, size, file.page_count, *parse_result


def diagram_match_entities(tables):
    for asset in filter_by_data_set(tables, tables.assets, "dataset:aveva-net-assets"):
        if get_metadata_value(asset, "FACILITY") == "ULA":
            yield asset.asset_id, 0, asset.asset_name, asset.external_id, "Asset"
            if len(asset.asset_name) > 10:
                yield asset.asset_id, 1, asset.asset_name[
                    3:
                ], asset.external_id, "Asset"


def diagram_tag_matches(tables):
    variants = [
        (tokens(text), asset_id, text)
        for asset_id, _, text, _, _ in diagram_match_entities(tables)
    ]
    by_first_token = group_by_key(variants, lambda variant: first(variant[0]))
    for file_id, page, page_tokens in pages(tables):
        match_counts = Counter(
            (asset_id, text)
            for start, token in enumerate(page_tokens)
            for tag_tokens, asset_id, text in by_first_token.get(token, ())
            if page_tokens[start : start + len(tag_tokens)] == tag_tokens
        )
        for match in max_by_key(
            match_counts, lambda match: match[0], lambda match: len(match[1])
        ).values():
            yield file_id, page, *match, match_counts[match]


def diagram_file_references(tables):
    documents = filter_by_data_set(tables, tables.stored_files, "dataset:d2-lci-files")
    targets = group_by_key(documents, lambda file: first(tokens(file.file_name)))
    for file_id, page, page_tokens in pages(tables):
        for token, count in Counter(page_tokens).items():
            for target in targets.get(token, ()):
                if target.file_id != file_id:
                    yield file_id, page, target.file_id, token, count


def get_matched_assets_by_file(tables):
    assets_by_file = {file.file_id: set() for file in valid(tables)}
    for file_id, _, asset_id, _, _ in diagram_tag_matches(tables):
        assets_by_file[file_id].add(asset_id)
    return assets_by_file


def diagram_asset_links(tables):
    assets_by_file = get_matched_assets_by_file(tables)
    for file in valid(tables):
        matched_ids = assets_by_file[file.file_id]
        stored_ids = links(file)
        counts = (
            len(matched_ids),
            len(matched_ids - stored_ids),
            len(stored_ids - matched_ids),
        )
        yield file.file_id, join_non_null(sorted(matched_ids | stored_ids)), *counts


def diagram_refresh_plan(tables):
    previews = filter_by_data_set(
        tables, tables.stored_files, "dataset:d2-interactive-pnids"
    )
    by_source = group_by_key(
        previews, lambda file: get_metadata_value(file, SOURCE_ID_KEY)
    )
    for file in valid(tables):
        derived = by_source[file.external_id] if file.external_id else []
        stale_count = sum(
            get_metadata_value(preview, SOURCE_UPLOAD_TIME_KEY) != upload(file)
            for preview in derived
        )
        state = "stale" if stale_count else "current" if derived else "new"
        yield file.file_id, len(derived), stale_count, state


def diagram_connected_groups(tables):
    assets_by_file = get_matched_assets_by_file(tables)
    edges = [
        ((0, file_id), (1, asset_id))
        for file_id, asset_ids in assets_by_file.items()
        for asset_id in asset_ids
    ]
    components = find_connected_components(
        [(0, file_id) for file_id in assets_by_file], edges
    )
    for group_id, file_ids in group_by_key(
        assets_by_file, lambda file_id: components[0, file_id][1]
    ).items():
        asset_count = len(
            set().union(*(assets_by_file[file_id] for file_id in file_ids))
        )
        yield from (
            (file_id, group_id, len(file_ids), asset_count) for file_id in file_ids
        )


def interactive_diagram_files(tables):
    latest_results = max_by_key(
        tables.diagram_results,
        lambda row: row.file_id,
        lambda row: (row.created_time, row.result_id),
    )
    formats = ("svg", "convSvg:", "image/svg+xml"), ("png", "convPng:", "image/png")
    for file in (file for file in valid(tables) if file.file_id in latest_results):
        metadata = {
            k: v for k, v in file.metadata.items() if k not in EXCLUDED_METADATA_KEYS
        } | {
            SOURCE_ID_KEY: file.external_id,
            SOURCE_UPLOAD_TIME_KEY: upload(file),
            "contextAgent": "Interactive P&ID pipeline",
            "contextAlgorithm": "Copy from source file",
        }
        shared_values = (
            file.folder,
            (
                "interactive-pnid-pipeline"
                if file.source_system is None
                else file.source_system
            ),
            data_set_id(tables, "dataset:d2-interactive-pnids"),
            format_metadata(metadata),
        )
        source_id = file.file_id if file.external_id is None else file.external_id
        stem = re.sub(r"\.[A-Za-z0-9_]{1,5}\Z", "", file.file_name)
        conversions = latest_results[file.file_id].convert_results or ()
        results_by_page = {entry["page"]: entry for entry in conversions if entry}
        for page, result in results_by_page.items():
            for extension, prefix, mime_type in formats:
                if page is not None and result[extension] is not None:
                    identifiers = (
                        f"{prefix}{source_id}:page{page}",
                        page,
                        f"{stem}-page{page}.{extension}",
                    )
                    yield file.file_id, *identifiers, mime_type, *shared_values, len(
                        result[extension]
                    )


def diagram_tag_coverage(tables):
    matches = list(diagram_tag_matches(tables))
    for asset_id, variant_no, name, external_id, _ in diagram_match_entities(tables):
        if variant_no == 0:
            file_ids = [
                file_id
                for file_id, _, matched_id, *_ in matches
                if matched_id == asset_id
            ]
            yield asset_id, external_id, name, len(set(file_ids)), len(file_ids)


def files_by_reference(tables):
    by_id = group_by_key(tables.stored_files, lambda file: file.file_id)
    by_external_id = group_by_key(tables.stored_files, lambda file: file.external_id)
    verdicts = {file.file_id: verdict(file) for file in candidates(tables)}
    references = {
        ("result", r.result_id): by_id[r.file_id] for r in tables.diagram_results
    }
    for derived in filter_by_data_set(
        tables, tables.stored_files, "dataset:d2-interactive-pnids"
    ):
        source_id = get_metadata_value(derived, SOURCE_ID_KEY)
        references["derived", derived.file_id] = (
            by_external_id[source_id] if source_id else None
        )
    for referrer, files in references.items():
        if files and len(files) == 1:
            (file,) = files
            size = None if file.file_bytes is None else len(file.file_bytes)
            identifiers = file.file_id, file.external_id, file.file_name
            yield *referrer, "found", *identifiers, size, verdicts.get(
                file.file_id, "not_candidate"
            )
        else:
            outcome = (
                "no_reference" if files is None else "ambiguous" if files else "missing"
            )
            yield *referrer, outcome, *[None] * 5
