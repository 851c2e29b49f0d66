"""Tests that compare the distributed operators with brute-force results on adversarial inputs."""

import math
import random
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col

from plantlake.operators.components import connected_components
from plantlake.operators.joins import fan_out_join
from plantlake.operators.linking import build_name_lookup
from plantlake.operators.merge import assign_surrogate_ids
from plantlake.operators.sequences import (
    merge_intervals,
    with_previous,
    with_running_totals,
)
from plantlake.operators.spatial import points_in_polygons
from plantlake.operators.spelling import find_one_edit_matches
from plantlake.operators.subtrees import aggregate_subtrees
from plantlake.operators.trees import traverse_ancestors, find_hierarchy_errors
from plantlake.sources.files import attach_bytes, resolve_references, select_files
from plantlake.staging import create_literal_df
from plantlake.tables import ASSETS
from tests.compare import assert_same_rows
from tests.expected.common import (
    find_connected_components,
    group_by_key,
    get_ancestor_chain,
)
from tests.expected.hierarchy import tree_problems
from tests.expected.links import is_one_edit_apart
from tests.expected.weather import is_point_in_polygon
from tests.lakes import asset

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def parents():
    """Parent map with a deep chain, a long cycle and tail, a dangling parent, and random nodes."""
    rng = random.Random(3)
    parent_map = {node: node - 1 for node in range(700)}
    parent_map |= {0: None, 300: 430, 600: 9999, 700: 700}
    parent_map |= {node: rng.randrange(900) for node in range(701, 900)}
    shuffled_ids = rng.sample(range(900), 900)
    id_map = dict(enumerate(shuffled_ids)) | {None: None, 9999: 9999}
    return {id_map[node]: id_map[parent] for node, parent in parent_map.items()}


@pytest.fixture(scope="module")
def nodes(spark, parents):
    return create_literal_df(spark, list(parents.items()), "node int, parent int")


@pytest.mark.parametrize("as_if_large", [False, True])
def test_traverse_ancestors_matches_reference(nodes, parents, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr("plantlake.operators.trees._FEW_WALKS", 0)
        monkeypatch.setattr("plantlake.operators.trees._MAX_BROADCAST_STEPS", 0)
    traversals = traverse_ancestors(nodes, trail=col("node")).collect()
    assert len(traversals) == len(parents)
    for row in traversals:
        chain = get_ancestor_chain(parents, row.node)
        next_parent = parents[chain[-1]]
        ending = (
            "root"
            if next_parent is None
            else "cycle" if next_parent in parents else "dangling"
        )
        assert (row.ending, list(dict.fromkeys(row.trail))) == (ending, chain)
        assert ending == "cycle" or (row.top, row.steps) == (chain[-1], len(chain) - 1)


def test_find_hierarchy_errors_matches_reference(nodes, parents):
    assert_same_rows(find_hierarchy_errors(nodes).collect(), tree_problems(parents))


def test_aggregate_subtrees_counts_item_once_per_common_ancestor(spark, parents):
    rng = random.Random(8)
    parent_map = {n: p if p in parents else None for n, p in parents.items()}
    items = [
        (rng.sample(range(905), 1 + n % 5), rng.randint(1, 9), n) for n in range(200)
    ]
    totals = {node: [0, 0, None] for node in parent_map}
    for ancestor in (
        ancestor
        for node in parent_map
        for ancestor in get_ancestor_chain(parent_map, node)
    ):
        totals[ancestor][0] += 1
    for members, weight, peak in items:
        for ancestor in {
            ancestor
            for member in members
            for ancestor in get_ancestor_chain(parent_map, member)
        }:
            totals[ancestor][1:] = totals[ancestor][1] + weight, peak
    result_df = aggregate_subtrees(
        create_literal_df(spark, list(parent_map.items()), "node int, parent int"),
        create_literal_df(spark, items, "members array<int>, weight bigint, peak int"),
    )
    assert_same_rows(
        result_df.collect(), [(node, *values) for node, values in totals.items()]
    )


def test_aggregate_subtrees_handles_chain_too_deep_to_enumerate_ancestors(spark):
    chain_df = spark.range(100_000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent"
    )
    items_df = create_literal_df(
        spark, [([70, 99_998], 1, 5)], "members array<long>, weight long, peak int"
    )
    mismatch_expr = "size != 100000 - node OR weight != int(node <= 99998)"
    assert aggregate_subtrees(chain_df, items_df).selectExpr(
        "count(*)", f"count_if({mismatch_expr})"
    ).first() == (100_000, 0)


@pytest.mark.parametrize(
    ("layout", "in_memory"),
    [({}, 10**6), (MULTI_PARTITION_CONF, 10**6), (MULTI_PARTITION_CONF, 20)],
)
def test_connected_components_on_path_star_and_random_graphs(
    spark, settings, layout, in_memory
):
    rng = random.Random(4)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((499, leaf) for leaf in range(300, 499)),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(700, 900)) for _ in range(200)]
    with settings(layout):
        result_df = connected_components(
            create_literal_df(spark, edges * 2, "one int, other int"), in_memory
        )
    assert_same_rows(result_df.collect(), find_connected_components([], edges).items())


def test_lag_and_running_totals_span_partitions(spark, settings):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaab"), rng.choice([-1, 0, 0, 0, 7]), row_id)
        for row_id in range(400)
    ]
    df = create_literal_df(spark, rows, "key string, time bigint, id int")
    order_cols = ["time", "id"]
    with settings(MULTI_PARTITION_CONF):
        lagged_df = with_previous(df, ["key"], order_cols, ["id"])
        totals_df = with_running_totals(lagged_df, ["key"], order_cols, total="id")
        actual = totals_df.select("id", "previous.id", "total").collect()
    expected = []
    for group in group_by_key(sorted(rows), lambda row: row[0]).values():
        ids = [row[2] for row in group]
        expected += zip(ids, [None, *ids], accumulate(ids), strict=False)
    assert_same_rows(actual, expected)


def test_merge_intervals_handles_gaps_and_nested_intervals(spark):
    intervals = [(0, 100), (20, 21), (95, 96), (110, 110), (121, 125), (-30, -11)]
    rows = [("k", *interval, 1) for interval in intervals]
    df = create_literal_df(
        spark, rows, "key string, start_time bigint, end_time bigint, n bigint"
    )
    merged = merge_intervals(df, ["key"], "n", max_gap_ms=10).collect()
    assert_same_rows(merged, [("k", -30, -11, 1), ("k", 0, 110, 4), ("k", 121, 125, 1)])


def test_one_edit_matches_agree_with_brute_force_on_all_short_words(spark, lake_of):
    words = [
        "".join(letters)
        for size in range(6)
        for letters in product("ab🔧", repeat=size)
    ]
    random.Random(6).shuffle(words)
    names, texts = words[::2], words[1::2]
    lake = lake_of(
        assets=[asset(asset_id, name) for asset_id, name in enumerate(names)]
    )
    unmatched_df = create_literal_df(spark, [(text,) for text in texts], "text string")
    expected = []
    for text in texts:
        if matches := [
            (n, name) for n, name in enumerate(names) if is_one_edit_apart(name, text)
        ]:
            expected.append((text, len(matches), *matches[-1]))
    result_df = find_one_edit_matches(
        unmatched_df, build_name_lookup(lake.read(ASSETS))
    )
    assert_same_rows(result_df.collect(), expected)


def test_points_in_polygons_handles_varied_sizes_and_spatial_skew(spark):
    rng = random.Random(7)
    stddevs = [0.001] * 600 + [1, 50] * 150
    points = [
        (n, rng.gauss(0, stddev), rng.gauss(0, stddev))
        for n, stddev in enumerate(stddevs)
    ]
    rings = []
    for area_id in range(40):
        radii = [10 ** (area_id % 8 - 4) * rng.uniform(0.2, 1) for _ in range(7)]
        vertices = [
            (r * math.sin(0.9 * n), r * math.cos(0.9 * n)) for n, r in enumerate(radii)
        ]
        rings.append((area_id, [*vertices, vertices[0]]))
    coord_schema = "latitude double, longitude double"
    result_df = points_in_polygons(
        create_literal_df(spark, points, f"point int, {coord_schema}"),
        create_literal_df(
            spark, rings, f"area int, ring array<struct<{coord_schema}>>"
        ),
    )
    expected = [
        (p, area)
        for p, *point in points
        for area, ring in rings
        if is_point_in_polygon(ring, point)
    ]
    assert_same_rows(result_df.select("point", "area").collect(), expected)


@pytest.mark.parametrize("crowd", [3, 700])
def test_fan_out_join_returns_each_pair_once_regardless_of_key_skew(spark, crowd):
    left_rows = list(enumerate(["hot", "hot", "rare", "unmatched", None]))
    right_rows = list(enumerate(["hot"] * crowd + ["rare", "unused", None]))
    result_df = fan_out_join(
        create_literal_df(spark, left_rows, "row int, key string"),
        create_literal_df(spark, right_rows, "partner int, key string"),
        ["key"],
    )
    expected = [
        (n, m)
        for n, key in left_rows
        for m, right_key in right_rows
        if key and key == right_key
    ]
    assert_same_rows(result_df.select("row", "partner").collect(), expected)


def test_new_surrogate_ids_are_unused_unique_and_independent_of_partitioning(spark):
    df = spark.range(100_000).selectExpr(
        "string(id) AS name", "if(id < 5, id, null) AS number"
    )
    used_ids_df = spark.range(50).toDF("number")
    first, second = (
        dict(
            assign_surrogate_ids(
                df.repartition(num_partitions), used_ids_df, "number", "name"
            ).collect()
        )
        for num_partitions in (2, 7)
    )
    assert first == second
    assert len(set(first.values())) == 100_000
    assert {name: n for name, n in first.items() if n < 50} == {
        str(n): n for n in range(5)
    }


def test_select_files_prefers_file_id_over_external_id(spark):
    schema = "file_id bigint, external_id string"
    files_df = create_literal_df(spark, [(1, "a"), (2, "b"), (3, "c")], schema)
    references_df = create_literal_df(
        spark, [(1, "b"), (None, "c"), (None, None)], schema
    )
    assert_same_rows(
        select_files(files_df, references_df).collect(), [(1, "a"), (3, "c")]
    )


def test_unresolved_file_references_report_reason(spark):
    schema = "file_id bigint, external_id string"
    files_df = create_literal_df(
        spark, [(1, "twice"), (2, "twice"), (3, "c"), (4, "")], schema
    )
    cases = [(9, "c", "missing"), (None, "C", "missing"), (None, "twice", "ambiguous")]
    cases += [(None, "", "no_reference"), (2, None, "found")]
    result_df = resolve_references(
        files_df, create_literal_df(spark, cases, f"{schema}, expected string")
    )
    assert_same_rows(
        result_df.collect(),
        [(status, status, 2 if status == "found" else None) for *_, status in cases],
    )


def test_attach_bytes_reads_missing_content_from_directory(spark, tmp_path):
    for name in ("1.pdf", "2.pdf", "notes.txt"):
        (tmp_path / name).write_bytes(b"from " + name.encode())
    rows = [(1, None), (2, b"stored"), (3, None)]
    files_df = create_literal_df(spark, rows, "file_id bigint, file_bytes binary")
    actual = attach_bytes(files_df, str(tmp_path)).collect()
    assert_same_rows(actual, [(1, b"from 1.pdf"), (2, b"stored"), (3, None)])
