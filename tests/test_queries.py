"""Tests that compare each exact-result query with its Python reference implementation."""

import re
from functools import cache

import duckdb
import pytest

from plantlake import plans
from plantlake.plans import sql
from tests.cases import run_selected_cases
from tests.compare import assert_same_rows, get_reference_implementation
from tests.expected.common import load_tables
from tests.lakes import SCHEMAS, build_lake

QUERIES = plans.get_queries()
EXACT_MATCH_QUERIES = [
    name for name, query in QUERIES.items() if get_reference_implementation(query)
]
load_tables_cached = cache(load_tables)


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory):
    empty_dir = build_lake(tmp_path_factory.mktemp("empty"))
    return {
        "generated": str(data_dir / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name, lake):
        return QUERIES[name](spark, folders[lake]).collect()

    return run_selected_cases(request, run_query, "name", "lake")


@pytest.mark.parametrize("lake", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_query_matches_reference_implementation(results, folders, name, lake):
    expected = list(
        get_reference_implementation(QUERIES[name])(load_tables_cached(folders[lake]))
    )
    assert expected or lake == "empty"
    assert_same_rows(results[name, lake].result(), expected)


@pytest.mark.parametrize("lake", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in EXACT_MATCH_QUERIES]
)
def test_approximate_and_ml_queries_return_no_rows_for_empty_lake(results, name, lake):
    assert name.startswith(("approx_", "learned_"))
    assert results[name, lake].result() == []


@pytest.fixture(scope="module")
def prefixed_dir(tmp_path_factory, awkward_tables):
    """Build the edge-case lake with every alert using an XML namespace prefix and an entity."""

    def rewrite_alert(body):
        if "<alert" not in body:
            return body
        body = re.sub(r"<(/?)(?=\w)", r"<\1cap:", body).replace("xmlns=", "xmlns:cap=")
        root_with_doctype = '<!DOCTYPE cap:alert [<!ENTITY english "en-GB">]><cap:alert'
        return body.replace("en-GB", "&english;").replace(
            "<cap:alert", root_with_doctype, 1
        )

    fetches = [
        row | {"body": row["body"] and rewrite_alert(row["body"])}
        for row in awkward_tables["cap_fetches"]
    ]
    return build_lake(
        tmp_path_factory.mktemp("prefixed"), **awkward_tables | {"cap_fetches": fetches}
    )


@pytest.mark.parametrize(
    "query",
    [
        "alert_update_chains",
        "cap_parameters",
        "weather_alerts_end_to_end",
    ],
)
def test_xml_prefixes_and_entities_do_not_affect_alert_results(
    spark, awkward_dir, prefixed_dir, query
):
    expected = get_reference_implementation(QUERIES[query])(
        load_tables_cached(awkward_dir)
    )
    assert_same_rows(QUERIES[query](spark, prefixed_dir).collect(), expected)
