"""Tests that sketch-based estimates stay within their error bounds."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from plantlake.plans.event_store import approx_event_duration_quantiles
from plantlake.plans.raw_store import approx_field_cardinality, approx_hot_references
from tests.expected.common import (
    LOG,
    LOG_REFERENCE_FIELD,
    as_text,
    load_tables,
    blank_to_none,
    string,
    writes,
)
from tests.lakes import build_lake, event, make_raw_row


@pytest.fixture(
    scope="module", params=["generated", "awkward", "larger than the sketches"]
)
def folder(request, data_dir, awkward_dir, tmp_path_factory):
    if request.param != "larger than the sketches":
        return str(data_dir / "sf0.01") if request.param == "generated" else awkward_dir
    rng = random.Random(1)
    names = [f"rare-{index}" for index in range(40_000)]
    names += [
        f"hot-{count}" for count in (30, 50, 70, 110, 130, 20_000) for _ in range(count)
    ]
    rng.shuffle(names)
    payloads = (json.dumps({LOG_REFERENCE_FIELD: name}) for name in names)
    end_times = (2**62 + int(rng.expovariate(1e-6)) for _ in names)
    return build_lake(
        tmp_path_factory.mktemp("large"),
        raw_rows=[
            make_raw_row(index, LOG, "key", payload)
            for index, payload in enumerate(payloads)
        ],
        clean_events=[
            event(n, f"e{n}", start_time=0, end_time=end)
            for n, end in enumerate(end_times)
        ],
    )


@pytest.fixture(scope="module")
def tables(folder):
    return load_tables(folder)


def test_cardinalities_are_within_five_percent(spark, folder, tables):
    distinct_values = defaultdict(set)
    for raw_row in tables.raw_rows:
        for name, value in raw_row.fields.items():
            if value is not None and not isinstance(value, dict | list):
                distinct_values[raw_row.raw_db, raw_row.raw_table, name].add(
                    as_text(value)
                )
    estimates = {
        row[:3]: row[3] for row in approx_field_cardinality(spark, folder).collect()
    }
    assert estimates.keys() == distinct_values.keys()
    for field, estimate in estimates.items():
        assert estimate >= 1
        assert estimate == pytest.approx(len(distinct_values[field]), rel=0.05, abs=2)


def test_hot_references_include_heavy_hitters_and_exclude_rare_values(
    spark, folder, tables
):
    references = (
        blank_to_none(string(raw_row.fields, LOG_REFERENCE_FIELD))
        for raw_row in writes(tables, LOG)
    )
    counts = Counter(filter(None, references))
    total = counts.total()
    estimates = approx_hot_references(spark, folder).collect()
    assert {name for name, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for name, estimate, total_rows in estimates:
        assert counts[name] >= 0.001 * total
        assert abs(estimate - counts[name]) <= 0.001 * total
        assert total_rows == total


def test_quantiles_are_observed_durations_within_rank_tolerance(spark, folder, tables):
    durations_by_type = defaultdict(list)
    for e in tables.clean_events:
        if None not in (e.start_time, e.end_time) and 0 <= e.start_time <= e.end_time:
            durations_by_type[e.event_type or "", e.event_subtype or ""].append(
                e.end_time - e.start_time
            )
    estimates = {
        row[:2]: row[2:]
        for row in approx_event_duration_quantiles(spark, folder).collect()
    }
    assert estimates.keys() == durations_by_type.keys()
    for key, (count, *quantiles) in estimates.items():
        durations = sorted(durations_by_type[key])
        tolerance = 0.01 * count + 1
        assert count == len(durations)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance
