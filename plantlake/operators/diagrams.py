"""Piping diagram validation, asset tag matching, and derived page image files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    format_string,
    inline,
    length,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    substr,
    substring,
    when,
)

from plantlake.functions import metadata
from plantlake.functions.text import file_stem, or_empty
from plantlake.operators.joins import fan_out_join
from plantlake.operators.latest import get_latest_per_key
from plantlake.operators.phrases import normalize_phrase, count_phrases

# Document size limits of the conversion service.
MAX_BYTES = 50 * 1024 * 1024
MAX_PAGES = 50

# Diagrams often omit the area code prefix of long asset names.
LONG_NAME_THRESHOLD = 10
AREA_CODE_LENGTH = 3

# Converted page formats: file suffix -> (id prefix, MIME type).
PAGE_FORMATS = {"svg": ("convSvg:", "image/svg+xml"), "png": ("convPng:", "image/png")}
# Derived file metadata: keys not inherited from the source, followed by lineage entries.
NON_INHERITED_KEYS = (
    "content:dos_extension",
    "content:object_name",
    "content:r_object_id",
    "files:name",
)
SOURCE_ID_KEY = "contextInteractivePnIdSourceDocExtId"
SOURCE_UPLOAD_KEY = "contextInteractivePnIdSourceDocUploadedTime"
PROVENANCE = {
    "contextAgent": "Interactive P&ID pipeline",
    "contextAlgorithm": "Copy from source file",
}
DEFAULT_SOURCE = "interactive-pnid-pipeline"


def validate_page_count(page_count: Column, max_pages: int = MAX_PAGES) -> Column:
    """Return the validation status for the page count of a PDF that passed the size check."""
    status = when(page_count.isNull(), "unreadable").when(
        page_count > max_pages, "too_many_pages"
    )
    return status.otherwise("valid")


def validate_files(
    files: DataFrame, max_bytes: int = MAX_BYTES, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Add ``byte_count`` and ``verdict``, which is ``valid`` or the first rejection reason."""
    has_pdf_header = substring("file_bytes", 1, 5).eqNullSafe(lit(b"%PDF-"))
    status = (
        when(col("byte_count") > max_bytes, "too_large")
        .when(~has_pdf_header, "not_pdf")
        .otherwise(validate_page_count(col("page_count"), max_pages))
    )
    with_size_df = files.withColumn("byte_count", length("file_bytes").cast("bigint"))
    return with_size_df.withColumn("verdict", status)


def build_name_variants(assets: DataFrame) -> DataFrame:
    """Return each asset's name (``variant_no`` 0) and, if long, the name without area code (1)."""
    name = col("asset_name")
    short_name = when(
        length(name) > LONG_NAME_THRESHOLD, substr(name, lit(AREA_CODE_LENGTH + 1))
    )
    return assets.select(
        "asset_id",
        posexplode(array(name, short_name)).alias("variant_no", "spelling"),
        "external_id",
        lit("Asset").alias("resource_type"),
    ).filter(col("spelling").isNotNull())


def pages(files: DataFrame) -> DataFrame:
    """Return one row per page with ``file_id``, 1-based ``page`` and ``page_text``."""
    exploded_df = files.select(
        "file_id", posexplode("page_texts").alias("page", "page_text")
    )
    return exploded_df.withColumn("page", col("page") + 1)


def find_tag_matches(files: DataFrame, name_variants: DataFrame) -> DataFrame:
    """Return the longest matching name variant and its hit count for each page and asset.

    ``name_variants`` is the output of ``build_name_variants``.
    """
    phrases_df = name_variants.select(
        normalize_phrase(col("spelling")).alias("phrase"),
        "asset_id",
        col("spelling").alias("matched_text"),
    )
    hits_df = count_phrases(pages(files), ["file_id", "page"], "page_text", phrases_df)
    matches_df = fan_out_join(hits_df, phrases_df, ["phrase"])
    key = ["file_id", "page", "asset_id"]
    return get_latest_per_key(
        matches_df.select(*key, "matched_text", "hits"), key, length("matched_text")
    )


def is_page_image() -> Column:
    """Return whether a file's external id has a converted page prefix."""
    is_svg, is_png = (
        col("external_id").startswith(prefix) for prefix, _ in PAGE_FORMATS.values()
    )
    return is_svg | is_png


def format_upload_time() -> Column:
    """Format a file's upload time for the metadata of its derived files, using -1 for null."""
    return coalesce("uploaded_time", lit(-1)).cast("string")


def derived_files(
    sources: DataFrame, conversions: DataFrame, data_set_id: int
) -> DataFrame:
    """Build one file per page and format from the latest conversion of each source.

    The latest conversion is selected using only ids and timestamps, so images are shuffled once.
    """
    versions_df = conversions.select("file_id", "result_id", "created_time")
    latest_df = get_latest_per_key(
        versions_df, ["file_id"], struct("created_time", "result_id")
    )
    entries = col("convert_results")

    def is_last_for_page(entry: Column, index: Column) -> Column:
        later_pages = array_compact(F.slice(col("pages"), index + 2, size(entries)))
        return ~array_contains(later_pages, entry["page"])

    formats = [
        struct(
            lit(suffix).alias("suffix"),
            lit(id_prefix).alias("id_prefix"),
            lit(mime_type).alias("mime_type"),
            col(suffix).alias("file_bytes"),
        )
        for suffix, (id_prefix, mime_type) in PAGE_FORMATS.items()
    ]
    lineage = {
        SOURCE_ID_KEY: or_empty("external_id"),
        SOURCE_UPLOAD_KEY: format_upload_time(),
        **{name: lit(value) for name, value in PROVENANCE.items()},
    }
    inherited_metadata = metadata.drop_keys(col("metadata"), NON_INHERITED_KEYS)
    inherited_df = sources.select(
        "file_id",
        coalesce("external_id", col("file_id").cast("string")).alias("source_id"),
        file_stem(col("file_name")).alias("stem"),
        "folder",
        coalesce("source_system", lit(DEFAULT_SOURCE)).alias("source_system"),
        "asset_ids",
        metadata.overlay(inherited_metadata, metadata.of(lineage)).alias("metadata"),
    )
    images_df = (
        conversions.select("result_id", entries, entries["page"].alias("pages"))
        .join(latest_df.join(inherited_df, "file_id"), "result_id")
        .withColumn(
            "copy",
            row_number().over(Window.partitionBy("result_id").orderBy("file_id")),
        )
        .filter(col("copy") == 1)
        .select(*inherited_df.columns, inline(F.filter(entries, is_last_for_page)))
        .select(*inherited_df.columns, "page", inline(array(*formats)))
    )
    return images_df.filter(col("file_bytes").isNotNull()).select(
        col("file_id").alias("source_file_id"),
        format_string("%s%s:page%d", "id_prefix", "source_id", "page").alias(
            "external_id"
        ),
        "page",
        format_string("%s-page%d.%s", "stem", "page", "suffix").alias("file_name"),
        "mime_type",
        "folder",
        "source_system",
        lit(data_set_id).cast("bigint").alias("data_set_id"),
        "metadata",
        "asset_ids",
        "file_bytes",
    )
