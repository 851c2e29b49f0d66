"""Validation and extraction of landed Common Alerting Protocol (CAP) 1.2 documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    count_if,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    when,
)

from plantlake.functions import metadata, payload
from plantlake.functions.text import words
from plantlake.functions.xml_tree import repeated, get_element_text
from plantlake.operators.columns import field_value, with_parsed_fields
from plantlake.operators.joins import lookup_join
from plantlake.operators.latest import get_latest_per_key
from plantlake.sources.documents import to_extract_rows, with_payload
from plantlake.sources.responses import landing_order, succeeded, verdict
from plantlake.staging import StagedResult, stage
from plantlake.tables import CAP_FETCHES, RawTable

# Lineage fields that identify a raw alert's source feed item.
SOURCE_URI = "source:uri"
SOURCE_TIME = "source:lastUpdatedTime"


def validate_fetches(fetches: DataFrame, min_infos: int = 2) -> DataFrame:
    """Add ``fields``, ``identifier`` and a rejection ``reason`` to each download.

    A valid download has a non-empty identifier and at least ``min_infos`` info blocks.
    """
    is_valid = (col("identifier") != "") & (
        size(repeated(field_value("info"))) >= min_infos
    )
    return (
        with_parsed_fields(with_payload(fetches, CAP_FETCHES))
        .withColumn("identifier", get_element_text(field_value("identifier")))
        .withColumn("reason", verdict(is_valid, col("payload").isNotNull()))
    )


def infos() -> Column:
    """Return the fields of each info block in a validated download."""
    return transform(repeated(field_value("info")), payload.members)


def get_latest_alerts(fetches: DataFrame, *columns: Column) -> DataFrame:
    """Compute ``columns`` from the ``fields`` of the latest valid download per ``identifier``."""
    valid_df = validate_fetches(fetches.filter(succeeded()), min_infos=0).filter(
        col("reason").isNull()
    )
    projected_df = valid_df.select(
        "identifier", landing_order().alias("_landed"), *columns
    )
    return get_latest_per_key(projected_df, ["identifier"], col("_landed")).drop(
        "_landed"
    )


def referenced_identifiers(references: Column) -> Column:
    """Extract the distinct identifiers from a list of ``sender,identifier,sent`` triples."""
    triples = transform(words(references), lambda entry: split(entry, ","))
    valid_triples = F.filter(triples, lambda parts: size(parts) == 3)
    return array_distinct(transform(valid_triples, lambda parts: parts[1]))


def feed_item_sort_key() -> Column:
    """Return a sort key that orders ``extract`` rows by their source feed item's timestamp."""
    return struct("source_time", "landed_id")


def select_latest_downloads(links: DataFrame, fetches: DataFrame) -> StagedResult:
    """Join ``item_links`` to their latest successful download, falling back to the latest attempt.

    Response bodies are not read. The ``repeated`` metric counts links shared by multiple items.
    """
    requested_urls = links.withColumnsRenamed(
        {"link": "url", "last_time": "source_time"}
    )
    sort_key = struct(succeeded().eqNullSafe(True), "fetched_time", "fetch_id")
    return stage(
        requested_urls.join(
            get_latest_per_key(fetches.drop("body"), ["url"], sort_key), "url", "left"
        ),
        repeated=count_if(col("item_count") > 1),
        first_id=F.min("fetch_id"),
        last_id=F.max("fetch_id"),
    )


def extract(
    selected: StagedResult,
    fetches: DataFrame,
    target: RawTable,
    language: str,
    min_infos: int = 2,
) -> DataFrame:
    """Return a raw row or a rejection per selected download, scanning only their fetch ID range.

    The payload is the full info block in the requested language. If several blocks match, they are
    merged field by field, with later blocks taking precedence.
    """
    id_bounds = (lit(selected.measures[bound]) for bound in ("first_id", "last_id"))
    bodies = fetches.filter(col("fetch_id").between(*id_bounds)).select(
        "fetch_id", "body"
    )
    downloads = lookup_join(selected.rows, bodies, "fetch_id").dropDuplicates(["url"])

    matching_infos = F.filter(
        infos(),
        lambda info: lower(get_element_text(info["language"])) == language.lower(),
    )
    merged_info = aggregate(matching_infos, metadata.of({}), metadata.overlay)
    lineage = struct(
        col("url").alias(SOURCE_URI), col("source_time").alias(SOURCE_TIME)
    )
    reason = when(col("landed_id").isNull(), "not_fetched").otherwise(col("reason"))
    return to_extract_rows(
        validate_fetches(downloads, min_infos).withColumn("reason", reason),
        target,
        "source_time",
        col("identifier").alias("row_key"),
        payload.build_json_object(merged_info, lineage).alias("payload"),
    )
