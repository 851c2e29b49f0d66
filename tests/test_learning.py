"""Tests that the models are accurate on holdout data and free of label leakage."""

from collections import Counter
from statistics import fmean

import pytest

from plantlake import Lake
from plantlake.learning.asset_matching import match_references
from plantlake.learning.notification_priority import predict_priorities
from plantlake.learning.operation_hours import predict_hours
from tests.expected.common import (
    LOG_REFERENCE_FIELD,
    NOTIFICATIONS,
    WORKORDERS,
    current,
    get_metadata_value,
    load_tables,
    blank_to_none,
    string,
)
from tests.expected.maintenance import hours, operations
from tests.lakes import asset, event, make_raw_row

CUTOFF_MS = 1_714_521_600_000


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "awkward"])
def folder(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / request.param)


@pytest.fixture(scope="module")
def tables(folder):
    return load_tables(folder)


@pytest.fixture
def is_learnable(folder, awkward_dir):
    return folder != awkward_dir


def test_matches_mistyped_references_to_assets(spark, folder, tables, is_learnable):
    names_by_id = {record.asset_id: record.asset_name for record in tables.assets}
    known_names = set(names_by_id.values())
    labels = {}
    for record in tables.clean_events:
        reference = blank_to_none(get_metadata_value(record, LOG_REFERENCE_FIELD))
        label = (
            names_by_id.get(record.asset_ids[0])
            if len(record.asset_ids or ()) == 1
            else None
        )
        is_unseen = label is None or record.last_updated_time >= CUTOFF_MS
        if reference and reference not in known_names and is_unseen:
            labels[record.event_id] = label

    result = match_references(Lake(spark, folder).sandbox())
    rows = result.rows.collect()
    assert sorted(row.event_id for row in rows) == sorted(labels)
    assert len({row[1:] for row in rows}) == len({row.asset_ref for row in rows})
    for row in rows:
        assert (
            row.score is None if row.predicted_asset_id is None else 0 <= row.score <= 1
        )
    if is_learnable:
        holdout = [row for row in rows if labels[row.event_id] is not None]
        accuracy = fmean(
            names_by_id.get(r.predicted_asset_id) == labels[r.event_id] for r in holdout
        )
        assert accuracy >= 0.9
        assert result.run.metrics["held_back_accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("dropped_word", ["first", "last"])
def test_matching_learns_from_training_links_without_label_leakage(
    lake_of, dropped_word
):
    # Each reference could be one asset name without its first word, or another without its last.
    words = ["ALPHA", "BRAVO", "DELTA", "GOLF", "HOTEL"]
    assets = [asset(n, f"NORTH {word}") for n, word in enumerate(words)]
    assets += [asset(10 + n, f"{word} INLET") for n, word in enumerate(words)]
    expected_id, other_id = (0, 10) if dropped_word == "first" else (10, 0)
    events = [
        event(
            n, word, metadata={LOG_REFERENCE_FIELD: word}, asset_ids=[expected_id + n]
        )
        for n, word in enumerate(words)
    ]
    events[0] |= {"asset_ids": [other_id], "last_updated_time": CUTOFF_MS}
    (row,) = match_references(
        lake_of(assets=assets, clean_events=events)
    ).rows.collect()
    assert row.predicted_asset_id == expected_id


def test_priority_model_beats_majority_class_baseline(
    spark, folder, tables, is_learnable
):
    train_counts, labels = Counter(), {}
    for row in current(tables, NOTIFICATIONS):
        if string(row.fields, "NotificationText") is not None:
            label = {"1": 1, "2": 2, "3": 3, "4": 4}.get(
                string(row.fields, "MaintPriority")
            )
            if label and row.last_updated_time < CUTOFF_MS:
                train_counts[label] += 1
            else:
                labels[row.row_key] = label

    result = predict_priorities(Lake(spark, folder).sandbox())
    rows = result.rows.collect()
    assert {row.row_key: row.known_priority for row in rows} == labels
    assert {row.predicted_priority for row in rows} <= {1, 2, 3, 4}
    if is_learnable:
        holdout = [row for row in rows if row.known_priority]
        accuracy = fmean(
            row.predicted_priority == row.known_priority for row in holdout
        )
        baseline = fmean(
            train_counts.most_common(1)[0][0] == row.known_priority for row in holdout
        )
        assert accuracy >= baseline + 0.25
        assert result.run.metrics["held_back_accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("taught", "expected"),
    [({}, 3), ({"lamp": "4"}, 4), ({"lamp": "4", "smoke": "1", "drip": "4"}, 1)],
)
def test_priority_model_ignores_case_and_holdout_labels(lake_of, taught, expected):
    examples = [(text, label, 1) for text, label in taught.items()] * 3
    examples += [("SMOKE", "2", CUTOFF_MS), ("smoke", "", 1)]
    raw_rows = [
        make_raw_row(
            n,
            NOTIFICATIONS,
            str(n),
            {"NotificationText": text, "MaintPriority": label},
            time,
        )
        for n, (text, label, time) in enumerate(examples)
    ]
    rows = predict_priorities(lake_of(raw_rows=raw_rows)).rows.collect()
    assert [row.predicted_priority for row in rows] == [expected, expected]


def test_hours_model_beats_planned_hours_baseline(spark, folder, tables, is_learnable):
    examples = {}
    for operation in operations(tables):
        planned = hours(operation.fields, "ForecastedWorkQty")
        confirmed = hours(operation.fields, "ConfirmationTotalQuantity") or None
        if planned and not (confirmed and operation.source_time < CUTOFF_MS):
            examples[operation.external_id] = planned, confirmed

    result = predict_hours(Lake(spark, folder).sandbox())
    rows = result.rows.collect()
    assert {row.external_id: row[1:3] for row in rows} == examples
    assert all(0 < row.predicted_hours < float("inf") for row in rows)
    if is_learnable:
        holdout = [row for row in rows if row.confirmed_hours]
        mae = fmean(abs(row.predicted_hours - row.confirmed_hours) for row in holdout)
        assert mae <= 0.7 * fmean(
            abs(row.planned_hours - row.confirmed_hours) for row in holdout
        )
        assert result.run.metrics["model_error_hours"] == pytest.approx(mae)


@pytest.mark.parametrize(("confirmed", "expected"), [("0", 3.0), ("4", 6.0)])
def test_hours_model_handles_zero_or_one_training_example(lake_of, confirmed, expected):
    quantities = [("2", confirmed), ("3", "0")]
    order_operations = [
        {
            "MaintenanceOrder": "1",
            "MaintenanceOrderOperation": str(index),
            "ForecastedWorkQty": planned_hours,
            "ConfirmationTotalQuantity": confirmed_hours,
        }
        for index, (planned_hours, confirmed_hours) in enumerate(quantities)
    ]
    order = make_raw_row(
        1, WORKORDERS, "1", {"to_MaintOrderOperation": {"results": order_operations}}
    )
    rows = (
        predict_hours(lake_of(raw_rows=[order]))
        .rows.filter("planned_hours = 3")
        .collect()
    )
    assert [row.predicted_hours for row in rows] == [pytest.approx(expected)]


def test_hours_model_learns_from_rare_token_in_large_vocabulary(lake_of):
    common_words = " ".join(f"w{index}" for index in range(2500))
    examples = (
        [(common_words, "2")] * 3
        + [("plain", "2")] * 3
        + [("seized", "16"), ("seized", "0")]
    )
    order_operations = [
        {
            "MaintenanceOrder": "1",
            "MaintenanceOrderOperation": str(index),
            "OperationDescription": description,
            "ForecastedWorkQty": "2",
            "ConfirmationTotalQuantity": confirmed_hours,
        }
        for index, (description, confirmed_hours) in enumerate(examples)
    ]
    order = make_raw_row(
        1, WORKORDERS, "1", {"to_MaintOrderOperation": {"results": order_operations}}
    )
    (row,) = predict_hours(lake_of(raw_rows=[order])).rows.collect()
    assert row.predicted_hours == pytest.approx(16, rel=0.1)
