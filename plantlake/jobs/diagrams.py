"""Jobs that publish interactive piping diagrams and link diagrams to assets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    sha2,
    size,
    sort_array,
)

from plantlake import mappings
from plantlake.lake import Lake, Table
from plantlake.operators.diagrams import derived_files, is_page_image, find_tag_matches
from plantlake.operators.latest import get_latest_per_key
from plantlake.operators.merge import plan_upsert
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.sinks.stores import apply_plan, replace_subset
from plantlake.sources.catalog import resolve_data_set
from plantlake.sources.files import (
    read_candidates,
    read_diagrams,
    read_entities,
    select_files,
)
from plantlake.staging import StagedResult, stage, run_concurrently
from plantlake.tables import (
    DIAGRAM_ANNOTATIONS,
    DIAGRAM_RESULTS,
    DROPPED_DIAGRAMS,
    STORED_FILES,
    TableSpec,
)


def publish_diagrams(
    lake: Lake,
    source_data_set: str = mappings.DOCUMENT_DATA_SET,
    asset_data_set: str = mappings.TAG_DATA_SET,
    target_data_set: str = mappings.INTERACTIVE_DATA_SET,
    content_folder: str | None = None,
    only: DataFrame | None = None,
) -> JobResult:
    """Upsert an SVG and a PNG file for each converted page of the valid diagrams.

    Assets detected on each page are written to ``diagram_annotations``, and invalid candidates to
    ``dropped_diagrams``. File content missing from the store is read from ``content_folder``.
    ``only`` restricts the run to the listed files, by ``file_id`` with ``external_id`` as fallback.
    """
    with JobRun(lake, "diagram-publish") as run:
        data_set_id = resolve_data_set(lake, target_data_set)
        is_valid = col("verdict") == "valid"
        classified_df = read_candidates(
            lake, source_data_set, content_folder=content_folder
        )
        if only is not None:
            classified_df = select_files(classified_df, only)
        candidates_df, counts = stage(
            classified_df.drop("file_bytes"), dropped=count_if(~is_valid)
        )
        valid_df = candidates_df.filter(is_valid)

        def replace_candidate_rows(spec: TableSpec, df: DataFrame) -> None:
            table = lake.table(spec)
            replace_subset(
                table, table.read().join(candidates_df, "file_id", "left_semi"), df
            )

        def write_dropped_diagrams() -> None:
            columns = ("file_id", "external_id", "byte_count", "page_count", "verdict")
            replace_candidate_rows(
                DROPPED_DIAGRAMS, candidates_df.filter(~is_valid).select(*columns)
            )

        def write_annotations() -> None:
            staged_annotations = stage(
                find_tag_matches(valid_df, read_entities(lake, asset_data_set))
            )
            replace_candidate_rows(DIAGRAM_ANNOTATIONS, staged_annotations.rows)
            run.count(annotations_total=staged_annotations.measures["rows"])

        def publish_images() -> StagedResult:
            staged_files = stage(
                derived_files(valid_df, lake.read(DIAGRAM_RESULTS), data_set_id)
            )
            run.count(**_upsert_images(lake.table(STORED_FILES), staged_files.rows))
            return staged_files

        staged_files, _, _ = run_concurrently(
            lake.spark, publish_images, write_annotations, write_dropped_diagrams
        )
        file_count = staged_files.measures["rows"]
        run.count(
            candidates_total=counts["rows"],
            errors=counts["dropped"],
            files_total=file_count,
        )
        return run.finish(staged_files.rows, file_count, f"Wrote {file_count} files.")


def link_diagrams(
    lake: Lake,
    source_data_set: str = mappings.DOCUMENT_DATA_SET,
    asset_data_set: str = mappings.TAG_DATA_SET,
) -> JobResult:
    """Link each valid diagram file to the assets detected in it, preserving existing links."""
    with JobRun(lake, "diagram-linking") as run:
        table = lake.table(STORED_FILES)
        projected_df = read_diagrams(lake, source_data_set).select(
            "file_id", "asset_ids", "page_texts"
        )
        diagrams_df = stage(projected_df).rows
        detected_assets_df = (
            find_tag_matches(diagrams_df, read_entities(lake, asset_data_set))
            .groupBy("file_id")
            .agg(collect_set("asset_id").alias("shown"))
        )
        detected_ids = coalesce("shown", array())
        stored_ids = coalesce(array_compact("asset_ids"), array())
        links_df = stage(
            diagrams_df.join(detected_assets_df, "file_id", "left").select(
                "file_id",
                sort_array(array_union(stored_ids, detected_ids)).alias("asset_ids"),
                size(detected_ids).cast("bigint").alias("detected"),
                size(array_except(detected_ids, stored_ids))
                .cast("bigint")
                .alias("added"),
                size(array_except(stored_ids, detected_ids))
                .cast("bigint")
                .alias("unconfirmed"),
            )
        ).rows
        updates_df = links_df.filter(col("added") > 0).select("file_id", "asset_ids")
        changed_count = table.merge(
            table.read().drop("asset_ids").join(updates_df, "file_id")
        )["rows"]
        run.count(files_changed=changed_count)
        return run.finish(
            links_df, changed_count, f"Added links to {changed_count} diagrams."
        )


def _upsert_images(table: Table, images_df: DataFrame) -> dict[str, int]:
    """Upsert page images, comparing by digest and writing bytes only for new or changed images."""

    def replace_bytes_with_digest(files_df: DataFrame) -> DataFrame:
        return files_df.withColumn("digest", sha2("file_bytes", 256)).drop("file_bytes")

    incoming_df = get_latest_per_key(
        replace_bytes_with_digest(images_df).drop("page"),
        ["external_id"],
        col("source_file_id"),
    )
    content_df = images_df.select("external_id", "source_file_id", "file_bytes")

    def upsert() -> dict[str, int]:
        stored_df = replace_bytes_with_digest(table.read().filter(is_page_image()))
        plan = plan_upsert(
            stored_df, incoming_df, ["external_id"], not_compared=["source_file_id"]
        )
        return apply_plan(table, plan, bulk=content_df)

    return table.retrying(upsert)
