"""Tests for the data that jobs write to the lake. All input data is synthetic."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

import pytest

from plantlake import mappings, tables
from plantlake.jobs import (
    diagrams,
    event_store,
    hierarchy,
    maintenance,
    plant_log,
    raw_store,
    weather,
)
from plantlake.operators.records import dead_letters, map_records
from plantlake.plans.hierarchy import hierarchy_delete_impact
from plantlake.plans.raw_store import raw_current_rows, raw_field_changes
from plantlake.sinks.quarantine import DuplicateKeyError
from plantlake.sources.catalog import DataSetError, read_watermark
from plantlake.sources.raw import read_current
from plantlake.sources.rest import RestSource
from tests import lakes
from tests.compare import assert_same_rows
from tests.expected import diagrams as expected_diagrams
from tests.expected.common import load_tables
from tests.faults import InjectedFailure, stop_before_writing
from tests.lakes import asset, element, event, make_raw_row, response

RUN_TIME = datetime(2024, 7, 1, tzinfo=UTC)
STORE_SPECS = [
    spec
    for spec in vars(tables).values()
    if isinstance(spec, tables.TableSpec)
    and spec not in (tables.JOB_RUNS, tables.JOB_METRICS)
]


def collect_rows(lake, spec, *columns):
    return lake.read(spec).selectExpr(*columns).collect()


def read_payloads(lake, table):
    return {
        row.row_key: json.loads(row.payload)
        for row in read_current(lake, table).collect()
    }


def metrics(lake):
    return dict(collect_rows(lake, tables.JOB_METRICS, "metric", "metric_value"))


def log_entry(row_id, time=100, **fields):
    payload = {"RawExtIdColumn": str(row_id), "RawDescriptionColumn": "leak", **fields}
    return make_raw_row(row_id, mappings.LOG_ENTRIES, f"key-{row_id}", payload, time)


def location(row_id, name, parent=""):
    payload = {"Functionallocation": name, "Superiorfunctionallocation": parent}
    return make_raw_row(row_id, mappings.LOCATIONS, f"key-{row_id}", payload)


def archive_log(lake):
    raw_store.copy_table(lake, *mappings.LOG_ENTRIES, *mappings.ARCHIVED_LOG_ENTRIES)


def make_alert_source(*info_blocks):
    """Build source rows for two feed items: one with a fetched link and a later one without."""
    links = {"item": ("here", 50), "late": ("nowhere", 60)}
    return {
        "raw_rows": [
            make_raw_row(time, mappings.FEED_ITEMS, key, {"link": link}, time)
            for key, (link, time) in links.items()
        ],
        "cap_fetches": [response(1, lakes.alert("gale-1", *info_blocks), url="here")],
    }


class TestRawStore:

    def test_snapshot_is_partitioned_by_raw_table(self, awkward_lake):
        files = raw_store.write_snapshot(awkward_lake).rows.inputFiles()
        assert any("/raw_db=met/raw_table=locations/" in file for file in files)

    def test_no_rows_are_pending_after_watermarks_advance(self, awkward_lake):
        assert not raw_store.read_pending_rows(awkward_lake).isEmpty()
        raw_store.advance_marks(awkward_lake)
        assert raw_store.read_pending_rows(awkward_lake).isEmpty()


class TestEventLoads:
    def test_load_writes_events_dead_letters_run_log_and_metrics(self, lake_of):
        invalid_row = log_entry(3, RawDescriptionColumn=7)
        lake = lake_of(
            raw_rows=[
                log_entry(1),
                log_entry(2, RawAssetNameReferenceColumn="P-1"),
                invalid_row,
            ],
            assets=[asset(7, "P-1")],
            clean_events=[
                event(40, "source-name:1", asset_ids=[9], metadata={"by hand": "yes"})
            ],
        )
        plant_log.load_events(lake)

        updated, inserted = (
            lake.read(tables.CLEAN_EVENTS).orderBy("external_id").collect()
        )
        assert (updated.event_id, updated.description, updated.asset_ids) == (
            40,
            "leak",
            [9],
        )
        assert updated.metadata["by hand"] == "yes"
        assert inserted.event_id > 40 and (
            inserted.asset_ids,
            inserted.data_set_id,
        ) == ([7], 1)
        assert (
            inserted.metadata[mappings.ORIGIN_KEY]
            == "Raw: plant-extract.log-entry.key-2"
        )
        dead_letter_rows = collect_rows(
            lake, tables.DEAD_LETTERS, "field_name", "reason", "payload"
        )
        assert dead_letter_rows == [
            ("RawDescriptionColumn", "not_string", invalid_row["payload"])
        ]
        runs = collect_rows(lake, tables.JOB_RUNS, "run_status", "elements_processed")
        assert runs == [("SUCCESS", 2)]
        expected_metrics = {
            "input_rows_total": 3,
            "errors": 1,
            "events_inserted": 1,
            "events_linked": 1,
        }
        assert metrics(
            lake
        ).items() >= expected_metrics.items() and "completion_time" in metrics(lake)

    @pytest.mark.parametrize(
        ("job", "error"),
        [
            (plant_log.load_events_or_fail, plant_log.BadRowError),
            (partial(plant_log.load_events, strict_names=True), DuplicateKeyError),
            (
                partial(plant_log.load_events, data_set="DATASET:PLANT-LOG"),
                DataSetError,
            ),
        ],
    )
    def test_failed_run_is_logged_and_writes_no_events(self, lake_of, job, error):
        lake = lake_of(
            raw_rows=[log_entry(1), log_entry(2, RawExtIdColumn=None)],
            assets=[asset(1, "P-1"), asset(2, "P-1")],
        )
        with pytest.raises(error):
            job(lake)
        assert lake.read(tables.CLEAN_EVENTS).isEmpty()
        ((status, message),) = collect_rows(
            lake, tables.JOB_RUNS, "run_status", "message"
        )
        assert status == "FAILURE" and message.startswith("Job failed: ")
        assert metrics(lake)["errors"] == 1 and "completion_time" not in metrics(lake)

    def test_rejects_ambiguous_data_set_name(self, lake_of):
        duplicates = [
            {"data_set_id": n, "external_id": mappings.WEATHER_DATA_SET} for n in (1, 2)
        ]
        with pytest.raises(DataSetError):
            weather.load_alerts(lake_of(data_sets=duplicates))

    def test_run_log_write_failure_does_not_fail_job(self, lake_of):
        lake = lake_of(raw_rows=[log_entry(1)])
        with stop_before_writing(tables.JOB_RUNS):
            assert plant_log.load_events_or_fail(lake).run.status == "SUCCESS"
        assert lake.read(tables.CLEAN_EVENTS).count() == 1

    def test_link_stage_is_optional(self, lake_of):
        entry = log_entry(1, RawAssetNameReferenceColumn=42)
        lake = lake_of(raw_rows=[entry], assets=[asset(7, "42")])
        for link, expected in ((False, []), (True, [7])):
            plant_log.load_events_in_stages(lake, link=link)
            assert collect_rows(lake, tables.CLEAN_EVENTS, "asset_ids") == [(expected,)]

    def test_incremental_load_resumes_from_failed_slice(self, lake_of):
        lake = lake_of(
            raw_rows=[log_entry(n, time) for n, time in enumerate([1, 10, 19, 20, 95])]
        )
        high_watermarks = []
        load = partial(
            plant_log.load_new_events,
            slice_ms=10,
            after_write=lambda batch: high_watermarks.append(batch.high),
        )
        with stop_before_writing(tables.CLEAN_EVENTS, after=1), pytest.raises(
            InjectedFailure
        ):
            load(lake)
        assert read_watermark(lake, mappings.LOG_WATERMARK_KEY) == 19
        assert load(lake).rows.count() == 2
        assert high_watermarks == [19, 20, 95]
        assert lake.read(tables.CLEAN_EVENTS).count() == 4
        assert (
            load(lake).rows.isEmpty()
            and read_watermark(lake, mappings.LOG_WATERMARK_KEY) == 95
        )

    def test_final_state_is_independent_of_slicing_and_restarts(self, lake_of):
        superseded_row = log_entry(
            1, time=10, RawExtIdColumn="twice", RawEndDateTimeColumn=5, only="here"
        )
        lake = lake_of(
            raw_rows=[
                superseded_row,
                log_entry(2, 15),
                log_entry(3, 30, RawExtIdColumn="twice"),
            ]
        )
        unsliced, sliced, resumed = (lake.sandbox() for _ in range(3))
        with stop_before_writing(tables.CLEAN_EVENTS, after=1), pytest.raises(
            InjectedFailure
        ):
            plant_log.load_new_events(resumed, slice_ms=10)

        def load_and_get_state(lake, slice_ms):
            plant_log.load_new_events(lake, slice_ms=slice_ms)
            stored_events = collect_rows(
                lake, tables.CLEAN_EVENTS, "external_id", "end_time", "metadata"
            )
            return sorted(stored_events), read_watermark(
                lake, mappings.LOG_WATERMARK_KEY
            )

        assert (
            load_and_get_state(unsliced, None)
            == load_and_get_state(sliced, 10)
            == load_and_get_state(resumed, 10)
        )

    @pytest.mark.parametrize("prefix", ["a.19", "a.1"])
    def test_delete_and_compaction_do_not_hide_later_events_or_allow_id_reuse(
        self, lake_of, tmp_path, prefix
    ):
        existing_events = [event(10**9 * n, f"a.{n}") for n in range(20)]
        lake = lake_of(clean_events=existing_events, raw_rows=[log_entry(1)])
        event_store.delete_events(lake, prefix)
        lakes.append_rows(tmp_path, "clean_events", [event(1, "after the delete")])
        lake.table(tables.CLEAN_EVENTS).compact()
        lakes.append_rows(
            tmp_path,
            "clean_events",
            [event(2, "after the compaction"), event(3, "a.19")],
        )
        plant_log.load_events(lake)
        event_ids = dict(
            collect_rows(lake, tables.CLEAN_EVENTS, "external_id", "event_id")
        )
        assert (
            event_ids.items()
            >= {"after the delete": 1, "after the compaction": 2, "a.19": 3}.items()
        )
        assert event_ids["source-name:1"] > 19 * 10**9

    def test_alerts_with_invalid_timestamps_are_quarantined_without_advancing_watermark(
        self, lake_of
    ):
        valid_row = make_raw_row(1, mappings.ALERTS, "good", {}, time=10)
        lake = lake_of(
            raw_rows=[
                valid_row,
                make_raw_row(2, mappings.ALERTS, "bad", {"expires": "soon"}, 20),
            ]
        )
        weather.load_alerts(lake)
        assert collect_rows(lake, tables.CLEAN_EVENTS, "description") == [(" - ",)]
        dead_letter_rows = collect_rows(
            lake, tables.DEAD_LETTERS, "field_name", "reason"
        )
        assert dead_letter_rows == [("expires", "bad_time")]
        assert read_watermark(lake, mappings.ALERT_WATERMARK_KEY) == 10

    def test_work_order_run_without_samples_writes_monitoring_event(self, lake_of):
        lake = lake_of()
        maintenance.load_workorders(lake, run_time=RUN_TIME)
        (monitoring_event,) = lake.read(tables.CLEAN_EVENTS).collect()
        assert monitoring_event.external_id == "pipeline.result:2024-07-01T00:00:00Z"
        assert (monitoring_event.event_type, monitoring_event.metadata) == (
            "pipeline-monitoring",
            {},
        )
        assert (
            RUN_TIME.timestamp() * 1000
            == monitoring_event.start_time
            <= monitoring_event.end_time
        )

    @pytest.mark.parametrize(
        ("prefix", "remaining"), [("a.19", 19), ("a.1", 9), ("a_", 20)]
    )
    def test_deletes_events_by_prefix(self, lake_of, prefix, remaining):
        lake = lake_of(
            clean_events=[event(n, f"a.{n}", metadata={"k": "v"}) for n in range(20)]
        )
        assert (
            event_store.delete_events(lake, prefix).run.metrics["deleted"]
            == 20 - remaining
        )
        assert (
            collect_rows(lake, tables.CLEAN_EVENTS, "metadata")
            == [({"k": "v"},)] * remaining
        )


class TestAssets:
    def test_sync_preserves_ids_and_other_hierarchies(self, lake_of):
        lake = lake_of(
            raw_rows=[
                location(1, "A"),
                location(2, "B", "A"),
                location(3, "C", "missing"),
            ],
            assets=[
                asset(1, "renamed", external_id="sap.floc:A", data_set_id=5),
                asset(
                    2,
                    "stranded",
                    external_id="sap.floc:C",
                    parent_external_id="sap.floc:A",
                ),
                asset(3, "elsewhere"),
                asset(2**40, "scrapped", parent_external_id="sap.floc:A"),
            ],
        )
        with stop_before_writing(tables.ASSETS), pytest.raises(InjectedFailure):
            hierarchy.sync_hierarchy(lake)
        assert lake.table(tables.ASSETS).version == 0

        hierarchy.sync_hierarchy(lake)
        assets_by_name = {
            row.asset_name: row for row in lake.read(tables.ASSETS).collect()
        }
        new_names = {"B", "Unassigned equipment", "Work centers"}
        assert assets_by_name.keys() == {"A", "stranded", "elsewhere"} | new_names
        assert (assets_by_name["A"].asset_id, assets_by_name["A"].data_set_id) == (1, 5)
        assert (
            len(
                {
                    assets_by_name[name].asset_id
                    for name in new_names
                    if assets_by_name[name].asset_id > 2**40
                }
            )
            == 3
        )
        assert collect_rows(lake, tables.HIERARCHY_PROBLEMS, "external_id") == [
            ("sap.floc:C",)
        ]

    @pytest.mark.parametrize(
        ("second", "problem"),
        [(location(2, "A"), "duplicate_id"), (location(2, "B", "B"), "no_root")],
    )
    def test_strict_sync_rejects_invalid_hierarchy(self, lake_of, second, problem):
        lake = lake_of(raw_rows=[location(1, "A"), second])
        with pytest.raises(hierarchy.InvalidHierarchyError):
            hierarchy.sync_hierarchy(lake, strict=True)
        assert lake.read(tables.ASSETS).isEmpty()
        assert collect_rows(lake, tables.HIERARCHY_PROBLEMS, "problem") == [(problem,)]

    def test_sync_deletions_match_impact_report(self, spark, lake_of, tmp_path):
        lake = lake_of(
            raw_rows=[location(1, "A"), location(2, "B", "A")],
            assets=[
                asset(1, "B", external_id="sap.floc:B"),
                asset(2, "adopted", parent_external_id="sap.floc:B"),
            ],
        )

        def sync_and_check_deletes():
            expected_deletes = (
                hierarchy_delete_impact(spark, str(tmp_path))
                .select("asset_name")
                .collect()
            )
            plan_df = hierarchy.sync_hierarchy(lake).rows
            assert (
                plan_df.filter("action = 'delete'").select("asset_name").collect()
                == expected_deletes
            )
            return expected_deletes

        assert [sync_and_check_deletes(), sync_and_check_deletes()] == [
            [],
            [("adopted",)],
        ]
        lakes.append_rows(
            tmp_path, "assets", [asset(3, "scrapped", parent_external_id="sap.floc:A")]
        )
        assert sync_and_check_deletes() == [("scrapped",)]

    def test_rejects_asset_missing_required_parent(self, lake_of):
        lake = lake_of(raw_rows=[location(1, "A"), location(2, "B", "A")])
        mapping = replace(mappings.LOCATION_MAPPING, needs_parent=True)
        records = map_records(read_current(lake, mappings.LOCATIONS), [mapping])
        dead_letter_rows = (
            dead_letters(records).select("row_key", "field_name", "reason").collect()
        )
        assert dead_letter_rows == [
            ("key-1", "Superiorfunctionallocation", "no_parent")
        ]

    def test_strict_location_lookup_rejects_duplicate_object_ids(self, awkward_lake):
        with pytest.raises(DuplicateKeyError):
            hierarchy.build_location_lookup(awkward_lake, strict=True)

    def test_place_upsert_preserves_parent_and_existing_labels(self, lake_of):
        payload = '{"name":"Bay","geometry":{"coordinates":[1.50,-2]}}'
        existing_fields = {"external_id": "location:p", "parent_external_id": "region"}
        existing_fields |= {"label_refs": ["own"]}
        lake = lake_of(
            raw_rows=[make_raw_row(1, mappings.PLACES, "p", payload)],
            assets=[asset(1, "Old", **existing_fields)],
        )
        weather.load_places(lake)
        (place,) = lake.read(tables.ASSETS).collect()
        assert (place.asset_id, place.asset_name, place.parent_external_id) == (
            1,
            "Bay",
            "region",
        )
        assert place.label_refs == ["own", "label:location"]
        assert place.metadata == {"longitude": "1.50", "latitude": "-2"}

    def test_coordinates_are_normalized_or_cleared_and_invalid_ones_are_not_published(
        self, lake_of
    ):
        coordinates = {
            "plain": "[-2e1,1.25E-3]",
            "broken": "[1]",
            "far": "[181,0]",
            "absent": "null",
        }
        template = '{"name":"Bay","geometry":{"coordinates":%s}}'
        rows = [
            make_raw_row(n, mappings.PLACES, k, template % coordinates[k])
            for n, k in enumerate(coordinates)
        ]
        lake = lake_of(
            raw_rows=rows,
            assets=[
                asset(
                    1, "Bay", external_id="location:broken", metadata={"latitude": "5"}
                )
            ],
        )
        weather.load_places(lake)
        metadata_by_id = dict(
            collect_rows(lake, tables.ASSETS, "external_id", "metadata")
        )
        assert metadata_by_id["location:plain"] == {
            "longitude": "-20",
            "latitude": "0.00125",
        }
        assert metadata_by_id["location:broken"] == {
            "longitude": None,
            "latitude": None,
        }

        weather.publish_features(lake)
        assert collect_rows(lake, tables.GEO_FEATURES, "geometry") == [
            ("POINT (-20.0 0.00125)",)
        ]
        dead_letter_reasons = dict(
            collect_rows(lake, tables.DEAD_LETTERS, "row_key", "reason")
        )
        assert dead_letter_reasons == {"broken": "bad_geometry", "far": "off_globe"}


class TestDiagrams:
    def test_files_annotations_and_dropped_candidates_are_written(
        self, awkward_lake, awkward_dir
    ):
        input_tables = load_tables(awkward_dir)
        published = diagrams.publish_diagrams(awkward_lake).rows.collect()
        stored_files = awkward_lake.read(tables.STORED_FILES).collect()
        new_files = [file for file in stored_files if file.load_no]
        assert len({file.file_id for file in stored_files}) == len(
            input_tables.stored_files
        ) + len(new_files)
        assert sorted(f.external_id for f in new_files) == sorted(
            {f.external_id for f in published}
        )
        contents = [
            (file.external_id, file.file_bytes, file.asset_ids) for file in published
        ]
        assert all(
            (file.external_id, file.file_bytes, file.asset_ids) in contents
            for file in new_files
        )

        annotations = (
            awkward_lake.read(tables.DIAGRAM_ANNOTATIONS).drop("load_no").collect()
        )
        assert_same_rows(
            annotations, expected_diagrams.diagram_tag_matches(input_tables)
        )
        expected_dropped = [
            r
            for r in expected_diagrams.diagram_candidate_check(input_tables)
            if r[-1] != "valid"
        ]
        actual_dropped = (
            awkward_lake.read(tables.DROPPED_DIAGRAMS).drop("load_no").collect()
        )
        assert_same_rows(actual_dropped, expected_dropped)

    def test_publishes_selected_files_from_content_folder(self, lake_of, tmp_path):
        diagram = {
            "file_name": "D.pdf",
            "mime_type": "application/pdf",
            "page_count": 1,
        }
        diagram |= {"metadata": mappings.DIAGRAM_METADATA, "data_set_id": 3}
        conversion = {
            "created_time": 1,
            "convert_results": [{"page": 1, "svg": b"<svg/>"}],
        }
        lake = lake_of(
            stored_files=[{"file_id": n, **diagram} for n in (1, 2, 3)],
            diagram_results=[
                {"result_id": n, "file_id": n, **conversion} for n in (1, 2, 3)
            ],
        )
        (tmp_path / "bytes").mkdir()
        for name in ("1.pdf", "3.pdf"):
            (tmp_path / "bytes" / name).write_bytes(b"%PDF-1.4")
        selected_df = (
            lake.read(tables.STORED_FILES)
            .filter("file_id < 3")
            .select("file_id", "external_id")
        )

        result = diagrams.publish_diagrams(
            lake, content_folder=str(tmp_path / "bytes"), only=selected_df
        )
        assert result.rows.select("external_id").collect() == [("convSvg:1:page1",)]
        assert collect_rows(lake, tables.DROPPED_DIAGRAMS, "file_id", "verdict") == [
            (2, "not_pdf")
        ]

    def test_target_data_set_must_exist(self, awkward_lake):
        with pytest.raises(DataSetError):
            diagrams.publish_diagrams(awkward_lake, target_data_set="missing")

    def test_linking_updates_only_asset_ids(self, awkward_lake):
        def read_files():
            return (
                awkward_lake.read(tables.STORED_FILES)
                .orderBy("file_id")
                .drop("load_no")
            )

        before_df = read_files()
        updated_rows = (
            diagrams.link_diagrams(awkward_lake).rows.filter("added > 0").collect()
        )
        assert (
            read_files().drop("asset_ids").collect()
            == before_df.drop("asset_ids").collect()
        )
        expected_links = dict(
            before_df.select("file_id", "asset_ids").collect()
        ) | dict(r[:2] for r in updated_rows)
        assert (
            dict(read_files().select("file_id", "asset_ids").collect())
            == expected_links
        )
