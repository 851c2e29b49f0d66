"""Count the pages of PDF files by parsing their structure.

Each file is split into its numbered objects, and the page tree is traversed like any other
hierarchy. Only decoding the compressed object streams of newer files uses a Python UDF.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    decode,
    explode,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    split,
    struct,
    try_element_at,
    udf,
    when,
)

from plantlake.operators.latest import get_latest_per_key
from plantlake.operators.trees import ROOT, traverse_ancestors
from plantlake.staging import stage

# One character per byte.
_CHARSET = "ISO-8859-1"
_STREAM_START_PATTERN = r"\bstream\r?\n"
_OBJECT_PATTERN = rf"(?s)(?<!\d)\d++\s++\d++\s++obj\b.*?(?:{_STREAM_START_PATTERN}.*?(?:endstream|\z)|endobj|\z)"
_REFERENCE_PATTERN = r"(\d+)\s+\d+\s+R\b"


def count_pages(files: DataFrame) -> DataFrame:
    """Return ``parsed_pages`` for each ``file_id`` with a valid page tree in its ``file_bytes``.

    A tree is valid if the trailer references a catalog, the catalog references the tree, and every
    branch ends in a page. Files that are truncated, corrupt or have an encrypted tree are omitted.
    """
    objects_df = stage(_parse_page_tree_nodes(files)).rows
    catalogs_df = objects_df.filter(col("number") == col("catalog"))
    edges_df = objects_df.select(
        "file_id", explode("children").alias("number"), col("number").alias("parent")
    )
    # The catalog is the only root, so orphaned branches never reach a root.
    tree_df = (
        edges_df.unionByName(
            catalogs_df.select("file_id", "number"), allowMissingColumns=True
        )
        .groupBy("file_id", "number")
        .agg(F.min("parent").alias("parent"))
    )
    parent_key = struct("file_id", col("parent").alias("number"))
    nodes_df = tree_df.select(
        struct("file_id", "number").alias("node"),
        when(col("parent").isNotNull(), parent_key).alias("parent"),
    )
    reachable_df = (
        traverse_ancestors(nodes_df).filter(col("ending") == ROOT).select("node.*")
    )
    return (
        reachable_df.join(objects_df, ["file_id", "number"], "left")
        .groupBy("file_id")
        .agg(
            count_if("is_page").cast("int").alias("parsed_pages"),
            count_if(col("is_page") | col("is_branch")).alias("sound_nodes"),
            F.sum(array_size("children")).alias("pointers"),
        )
        # In a tree, every node except the root is referenced exactly once.
        .filter("parsed_pages > 0 AND sound_nodes = pointers + 1")
        .select("file_id", "parsed_pages")
    )


def _parse_page_tree_nodes(files: DataFrame) -> DataFrame:
    """Return the latest version of each page tree object, with its ``children``."""
    text = decode("file_bytes", _CHARSET)
    root_refs = regexp_extract_all(text, lit(rf"/Root\s*{_REFERENCE_PATTERN}"), 1)
    complete_files_df = files.filter(text.startswith("%PDF-") & text.contains("%%EOF"))
    raw_objects_df = complete_files_df.select(
        "file_id",
        try_element_at(root_refs, lit(-1)).try_cast("bigint").alias("catalog"),
        regexp_extract_all(text, lit(_OBJECT_PATTERN), 0).alias("objects"),
    ).select(
        "file_id", "catalog", posexplode_outer("objects").alias("position", "object")
    )

    header = split("object", _STREAM_START_PATTERN, 2)[0]
    body = col("object")
    is_object_stream = header.rlike(r"/Type\s*/ObjStm\b")
    # Drop drawing and font streams here, since they make up most of a file.
    objects_df, metrics = stage(
        raw_objects_df.withColumn(
            "object", when(is_object_stream, body).otherwise(header)
        ),
        packed=count_if(is_object_stream),
    )
    if metrics["packed"]:
        decoded_df = objects_df.filter(is_object_stream).withColumn(
            "object", explode(_decode_object_stream(body))
        )
        objects_df = objects_df.filter(~is_object_stream).union(decoded_df)

    # A catalog references its page tree. A branch lists its children inline or references an array.
    child_refs = regexp_substr(
        body,
        lit(
            rf"/(?:Pages|Kids)\s*(?:{_REFERENCE_PATTERN}|\[[^\]]*\])|\A[\d\s]+obj\s*\[[^\]]*\]"
        ),
    )
    children = regexp_extract_all(child_refs, lit(_REFERENCE_PATTERN), 1).try_cast(
        "array<bigint>"
    )
    parsed_df = objects_df.select(
        "file_id",
        "catalog",
        "position",
        regexp_extract(body, r"\A\d+", 0).try_cast("bigint").alias("number"),
        body.rlike(r"/Type\s*/Page\b").alias("is_page"),
        child_refs.isNotNull().alias("is_branch"),
        children.alias("children"),
    )
    return get_latest_per_key(parsed_df, ["file_id", "number"], col("position")).filter(
        "is_page OR is_branch"
    )


def _decode_object_stream(object_stream: Column) -> Column:
    """Extract the objects from a compressed object stream, formatted as regular PDF objects."""

    @udf("array<string>", useArrow=True)
    def unpack(text: str | None) -> list[str] | None:
        if text is None:
            return None
        try:
            header, content = re.split(_STREAM_START_PATTERN, text, maxsplit=1)
            if "/FlateDecode" in header:
                content = zlib.decompress(content.encode(_CHARSET)).decode(_CHARSET)
            first_offset = int(re.findall(r"/First\s+(\d+)", header)[0])
            index = [int(number) for number in content[:first_offset].split()]
        except (zlib.error, ValueError, IndexError):
            return []
        starts = [first_offset + offset for offset in index[1::2]]
        spans = zip(index[::2], starts, [*starts[1:], None], strict=False)
        return [f"{number} 0 obj {content[start:end]}" for number, start, end in spans]

    return unpack(object_stream)
