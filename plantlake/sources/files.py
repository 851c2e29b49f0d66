"""Readers for the file store and for the assets that can appear in diagrams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    nullif,
    regexp_extract,
    struct,
    when,
)

from plantlake import mappings
from plantlake.lake import Lake
from plantlake.operators.diagrams import build_name_variants, validate_files
from plantlake.operators.joins import lookup_join
from plantlake.sources.catalog import read_data_set
from plantlake.tables import ASSETS, STORED_FILES


def filter_by_metadata(df: DataFrame, metadata_filter: Mapping[str, str]) -> DataFrame:
    """Return the rows whose metadata matches every key-value pair in ``metadata_filter``."""
    for key, value in metadata_filter.items():
        df = df.filter(col("metadata")[key] == value)
    return df


def read_candidates(
    lake: Lake,
    data_set: str = mappings.DOCUMENT_DATA_SET,
    mime_type: str = mappings.DIAGRAM_MIME_TYPE,
    metadata_filter: Mapping[str, str] = mappings.DIAGRAM_METADATA,
    content_folder: str | None = None,
) -> DataFrame:
    """Read the files tagged as piping diagrams, with their validation result in ``verdict``."""
    files = read_data_set(lake, STORED_FILES, data_set).filter(
        col("mime_type") == mime_type
    )
    files = filter_by_metadata(files, metadata_filter)
    return validate_files(
        attach_bytes(files, content_folder) if content_folder else files
    )


def read_diagrams(lake: Lake, data_set: str = mappings.DOCUMENT_DATA_SET) -> DataFrame:
    """Read the candidate diagram files that pass validation."""
    return read_candidates(lake, data_set).filter(col("verdict") == "valid")


def read_entities(
    lake: Lake,
    data_set: str = mappings.TAG_DATA_SET,
    metadata_filter: Mapping[str, str] = mappings.TAG_METADATA,
) -> DataFrame:
    """Return the name variants of one facility's assets, for matching against diagrams."""
    return build_name_variants(
        filter_by_metadata(read_data_set(lake, ASSETS, data_set), metadata_filter)
    )


def resolve_references(files: DataFrame, references: DataFrame) -> DataFrame:
    """Resolve each file reference by ``file_id``, or by ``external_id`` if ``file_id`` is null.

    Both columns are replaced by ``outcome`` (``no_reference``, ``missing``, ``ambiguous`` or
    ``found``) and the resolved ``file_id``. An unmatched ID never falls back to ``external_id``.
    """

    def build_join_key(file_id: Column | None, external_id: Column | None) -> Column:
        id_part = lit(file_id).cast("bigint")
        name_part = lit(external_id).cast("string")
        return struct(id_part.alias("id"), name_part.alias("name"))

    file_id = col("file_id")
    external_id = nullif("external_id", lit(""))
    file_id_key = when(file_id.isNotNull(), build_join_key(file_id, None))
    external_id_key = when(external_id.isNotNull(), build_join_key(None, external_id))
    file_lookup = (
        files.select(
            "file_id",
            explode(array_compact(array(file_id_key, external_id_key))).alias("_key"),
        )
        .groupBy("_key")
        .agg(count(lit(1)).alias("_holders"), F.min("file_id").alias("file_id"))
    )
    keyed_df = references.withColumn(
        "_key", coalesce(file_id_key, external_id_key)
    ).drop("file_id", "external_id")
    outcome = (
        when(col("_key").isNull(), "no_reference")
        .when(col("_holders").isNull(), "missing")
        .when(col("_holders") > 1, "ambiguous")
        .otherwise("found")
    )
    result_columns = {
        "outcome": outcome,
        "file_id": when(col("_holders") == 1, file_id),
    }
    resolved_df = lookup_join(keyed_df, file_lookup, "_key").withColumns(result_columns)
    return resolved_df.select(*keyed_df.drop("_key").columns, *result_columns)


def select_files(files: DataFrame, references: DataFrame) -> DataFrame:
    """Return each file that the references resolve to once, with all its columns."""
    resolved_ids = (
        resolve_references(files, references).select("file_id").dropna().distinct()
    )
    return files.join(resolved_ids, "file_id", "left_semi")


def attach_bytes(files: DataFrame, content_folder: str) -> DataFrame:
    """Fill null ``file_bytes`` from the files named ``<file_id>.*`` in ``content_folder``."""
    binary_files = files.sparkSession.read.format("binaryFile").load(content_folder)
    contents_by_id = binary_files.select(
        regexp_extract("path", r"/(\d+)(\.[^/]*)?\z", 1)
        .try_cast("bigint")
        .alias("file_id"),
        "content",
        "modificationTime",
    )
    latest_contents = contents_by_id.groupBy("file_id").agg(
        max_by("content", "modificationTime").alias("_content")
    )
    joined_df = files.join(latest_contents, "file_id", "left")
    return joined_df.withColumn("file_bytes", coalesce("file_bytes", "_content")).drop(
        "_content"
    )
