"""Queries on piping diagrams: status, referenced assets and documents, and derived files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, get, length, lit, when

from plantlake import mappings
from plantlake.functions.text import tokens
from plantlake.jobs.diagrams import link_diagrams, publish_diagrams
from plantlake.lake import Lake
from plantlake.operators import diagrams
from plantlake.operators.components import connected_components
from plantlake.operators.joins import fan_out_join, lookup_join
from plantlake.operators.pdf import count_pages
from plantlake.operators.phrases import normalize_phrase, count_phrases
from plantlake.plans.flat import flat
from plantlake.sources.catalog import read_data_set
from plantlake.sources.files import (
    read_candidates,
    read_diagrams,
    read_entities,
    resolve_references,
)
from plantlake.staging import stage
from plantlake.tables import DIAGRAM_RESULTS, STORED_FILES


def interactive_diagram_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVG and PNG files published for the pages of valid diagrams."""
    files = publish_diagrams(Lake(spark, data_dir).sandbox()).rows
    files_with_size = files.withColumn(
        "byte_count", length("file_bytes").cast("bigint")
    )
    return flat(
        files_with_size, *files_with_size.drop("asset_ids", "file_bytes").columns
    )


def diagram_match_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name variants used to match one facility's assets in diagrams."""
    return read_entities(Lake(spark, data_dir))


def diagram_candidate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate piping diagram files with their validation status."""
    candidates = read_candidates(Lake(spark, data_dir))
    return candidates.select(
        "file_id", "external_id", "byte_count", "page_count", "verdict"
    )


def files_by_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each conversion result and derived file to its source diagram and validation status."""
    lake = Lake(spark, data_dir)
    files = lake.read(STORED_FILES)
    results = lake.read(DIAGRAM_RESULTS).selectExpr(
        "'result' AS referrer_kind", "result_id AS referrer_id", "file_id"
    )
    derived = read_data_set(lake, STORED_FILES, mappings.INTERACTIVE_DATA_SET).select(
        lit("derived").alias("referrer_kind"),
        col("file_id").alias("referrer_id"),
        col("metadata")[diagrams.SOURCE_ID_KEY].alias("external_id"),
    )
    references = results.distinct().unionByName(derived, allowMissingColumns=True)
    file_details = (
        files.selectExpr(
            "file_id",
            "external_id",
            "file_name",
            "bigint(length(file_bytes)) AS byte_count",
        )
        .join(read_candidates(lake).select("file_id", "verdict"), "file_id", "left")
        .fillna({"verdict": "not_candidate"})
    )
    return lookup_join(
        resolve_references(files, references), file_details, "file_id"
    ).select("referrer_kind", "referrer_id", "outcome", *file_details.columns)


def diagram_pdf_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate candidates using the parsed PDF page count, not the scanner's ``page_count``."""
    candidates = read_candidates(Lake(spark, data_dir))
    should_parse = ~col("verdict").isin("too_large", "not_pdf")
    status = when(should_parse, diagrams.validate_page_count(col("parsed_pages")))
    return candidates.join(
        count_pages(candidates.filter(should_parse)), "file_id", "left"
    ).select(
        "file_id",
        "external_id",
        "byte_count",
        "page_count",
        "parsed_pages",
        col("parsed_pages").isNotNull().alias("readable"),
        status.otherwise(col("verdict")).alias("verdict"),
    )


def diagram_tag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets matched on each page of the valid diagrams."""
    lake = Lake(spark, data_dir)
    return diagrams.find_tag_matches(read_diagrams(lake), read_entities(lake))


def diagram_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid diagrams and pages showing each facility asset; 0 marks a coverage gap."""
    lake = Lake(spark, data_dir)
    entities = read_entities(lake)
    match_counts = (
        diagrams.find_tag_matches(read_diagrams(lake), entities)
        .groupBy("asset_id")
        .agg(count_distinct("file_id").alias("diagrams"), count(lit(1)).alias("pages"))
    )
    return (
        entities.filter(col("variant_no") == 0)
        .selectExpr("asset_id", "external_id", "spelling AS asset_name")
        .join(match_counts, "asset_id", "left")
        .fillna(0, ["diagrams", "pages"])
    )


def diagram_file_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the other documents that each diagram page references by drawing number."""
    lake = Lake(spark, data_dir)
    targets = read_data_set(lake, STORED_FILES, mappings.DOCUMENT_DATA_SET).select(
        col("file_id").alias("target_file_id"),
        get(tokens(col("file_name")), 0).alias("phrase"),
    )
    pages = diagrams.pages(read_diagrams(lake))
    matches = count_phrases(pages, ["file_id", "page"], "page_text", targets)
    return (
        fan_out_join(matches, targets, ["phrase"])
        .filter("file_id != target_file_id")
        .selectExpr(
            "file_id", "page", "target_file_id", "phrase AS drawing_number", "hits"
        )
    )


def diagram_asset_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid diagram's asset links after adding its matched assets."""
    links = link_diagrams(Lake(spark, data_dir).sandbox()).rows
    return flat(links, *links.columns)


def diagram_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid diagram as new, stale (re-uploaded since conversion) or current."""
    lake = Lake(spark, data_dir)
    counts_by_upload = (
        read_data_set(lake, STORED_FILES, mappings.INTERACTIVE_DATA_SET)
        .groupBy(
            col("metadata")[diagrams.SOURCE_ID_KEY].alias("external_id"),
            col("metadata")[diagrams.SOURCE_UPLOAD_KEY].alias("upload"),
        )
        .agg(count(lit(1)).alias("from_upload"))
        .filter(col("external_id") != "")
    )
    counts_by_source = counts_by_upload.groupBy("external_id").agg(
        F.sum("from_upload").alias("derived_files")
    )
    sources = read_diagrams(lake).withColumn("upload", diagrams.format_upload_time())
    sources = lookup_join(sources, counts_by_source, "external_id")
    refresh_state = (
        when(col("derived_files") == 0, "new")
        .when(col("outdated_files") > 0, "stale")
        .otherwise("current")
    )
    return (
        lookup_join(sources, counts_by_upload, ["external_id", "upload"])
        .fillna(0, ["derived_files", "from_upload"])
        .selectExpr(
            "file_id", "derived_files", "derived_files - from_upload AS outdated_files"
        )
        .withColumn("refresh_state", refresh_state)
    )


def diagram_connected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group valid diagrams into connected components based on shared assets.

    Diagrams matching a name variant are linked to the one with the lowest file id (the anchor), and
    each asset links the anchors of its variants. An asset on many diagrams therefore adds one edge
    per diagram rather than one per pair.
    """
    lake = Lake(spark, data_dir)
    files = stage(read_diagrams(lake).select("file_id", "page_texts")).rows
    variants = read_entities(lake).select(
        "asset_id", normalize_phrase(col("spelling")).alias("phrase")
    )
    matches = stage(
        count_phrases(diagrams.pages(files), ["file_id"], "page_text", variants)
    ).rows
    anchors = matches.groupBy("phrase").agg(F.min("file_id").alias("anchor"))
    matched_variants = lookup_join(variants, anchors, "phrase", "inner")
    assets = matched_variants.groupBy("asset_id").agg(F.min("anchor").alias("file_id"))
    edges = lookup_join(matches, anchors, "phrase").select("file_id", "anchor")
    edges = edges.union(
        matched_variants.join(assets, "asset_id").select("file_id", "anchor")
    )

    groups = connected_components(edges.toDF("one", "other")).toDF(
        "file_id", "group_id"
    )
    members = stage(
        files.join(groups, "file_id", "left")
        .join(assets.groupBy("file_id").count(), "file_id", "left")
        .selectExpr(
            "file_id",
            "coalesce(group_id, file_id) AS group_id",
            "nvl(count, 0) AS assets",
        )
    ).rows
    group_sizes = members.groupBy("group_id").agg(
        count(lit(1)).alias("group_files"), F.sum("assets").alias("group_assets")
    )
    return lookup_join(members, group_sizes, "group_id").select(
        "file_id", "group_id", "group_files", "group_assets"
    )
