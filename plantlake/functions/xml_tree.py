"""Convert schemaless XML to JSON. Spark's built-in XML reader needs the field names in advance."""

from __future__ import annotations

import json
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    lit,
    try_element_at,
)

from plantlake.functions import payload

# JSON key for the text of an element that also has attributes or children.
TEXT_KEY = ""


def xml_to_json(xml_text: Column) -> Column:
    """Convert the root element to a JSON string; return null for malformed XML.

    An element with no attributes or children becomes its text, with whitespace preserved. Any other
    element becomes an object of its attributes followed by its children, keyed by local name, with
    repeated names collected into arrays. Internal entities are resolved, and documents that require
    external entities are rejected.
    """

    @arrow_udf("string")
    def convert(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_document_to_json(doc.as_py()) for doc in documents], pa.string()
        )

    return convert(xml_text)


def repeated(value: Column) -> Column:
    """Return the values of a missing, single or repeated element as an array."""
    return coalesce(payload.elements(value), array_compact(array(value)))


def last(value: Column) -> Column:
    """Return the value of an element's last occurrence."""
    return coalesce(try_element_at(payload.elements(value), lit(-1)), value)


def get_element_text(value: Column) -> Column:
    """Return the text of an element's last occurrence, or null if the element is missing."""

    def extract_text(element: Column) -> Column:
        text_content = coalesce(
            payload.string(payload.members(element)[TEXT_KEY]), lit("")
        )
        return payload.string(element).when(element.isNotNull(), text_content)

    return payload.evaluate_once(last(value), extract_text)


def _document_to_json(xml_text: str | None) -> str | None:
    try:
        value = _value(ElementTree.fromstring(xml_text or ""))
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    except (ElementTree.ParseError, RecursionError):
        return None


def _value(element: ElementTree.Element) -> str | dict:
    if not len(element) and not element.attrib:
        return element.text or ""
    values_by_name: dict[str, list] = {}
    for name, value in (
        *element.items(),
        *((child.tag, _value(child)) for child in element),
    ):
        values_by_name.setdefault(name.rpartition("}")[2], []).append(value)
    direct_text = "".join(
        filter(None, (element.text, *(child.tail for child in element)))
    )
    if direct_text.strip():
        values_by_name[TEXT_KEY] = [direct_text]
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
