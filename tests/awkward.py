"""Edge-case test data, sampled from small value pools to force key and timestamp collisions.

All data is synthetic, including the malformed JSON and XML.
"""

import json
import random

from tests import lakes
from tests.expected.common import JsonNumber
from tests.lakes import element

ABSENT = object()
START_TIME_MS = 1_714_000_000_000
ASSET_NAMES = ["P-1", "p-1", "P-11", "P-2", "0042", "42", "0", "Ø 🔧"]
ASSET_NAMES += ["1A-PT-0001-A", "1B-PT-0001-A", "1.50"]
REFERENCES = [
    *ASSET_NAMES,
    "",
    " ",
    " ",
    " P-1",
    "P-1\n",
    "P-",
    "PP-1",
    "P-3",
    "-P1",
    "00",
    "Ø🔧",
    "4",
]
NUMBERS = [
    "0",
    "-0",
    "42",
    "1.50",
    "-12.9",
    "1e3",
    "1E+400",
    "9007199254740993",
    "-" + "9" * 20,
]
EDGE_CASE_VALUES = [
    *map(JsonNumber, NUMBERS),
    *(
        None,
        True,
        False,
        "",
        " ",
        "5",
        "true",
        "a|",
        "|",
        '{"a":1}',
        "[",
        'say "1": \\',
        "🔧\t",
    ),
    *([], {}, {"z": JsonNumber("1.0"), "a": ["🔧", "\\uD83D", '"|', None, {"|": "|"}]}),
]
DATES = [
    *("/Date(1663061410000)/", "/Date(1663061410120)/", "/Date(999999999999)/"),
    *(
        "/Date(16630614100)/",
        "/Date(-62135596800000)/",
        f"/Date({'9' * 20})/",
        "/Date(123)/",
    ),
    *(
        "/Date(253402300799999)/",
        "/Date(253402300800000)/",
        "/Date(1663061410000+0100)/",
    ),
    *("/Date(1663061410000)/\n", "/Date(0000000000000000000005)/"),
]
INSTANTS = [
    *(
        "2024-03-31T02:30:00+01:00",
        "2024-01-17T22:00:00.129Z",
        "1969-12-31T23:59:59.9995Z",
    ),
    *("2024-01-17T22:00-03:30", "2024-01-17T22:00:00+0530", "2024-02-29T00:00:00-00:00")
    * 2,
    *("2024-02-30T00:00:00Z", "2024-01-17T22:00:00", "2024-01-17T25:00:00Z", "soon"),
]
POLYGONS = [
    "0,0 0,4 4,4 4,0 0,0",
    "\n -3,-3 -3,3 3,3 0.0,0.1 3,-3 -3.0,-3 \n",
    "0,0 4,4.1 4,0 0,4.1 0,0",
    "-5000,-5000 -5000,5000 5000,0 -5000,-5000",
    "0.2,0.2 0.2,0.4 0.4,0.4 0.4,0.2 0.2,0.2",
    *("1,1 1,1 1,1 1,1", "0,0 0,4 4,4 4,0", "0,0 4,4 0,0"),
    *("0,0 0,4 4e0,4 0,0", "0,0,0 0,4 4,4 0,0,0"),
]
INVALID_BODIES = [
    None,
    "",
    "plain",
    "<html><p>closed</p></html>",
    "<html><br></html>",
    "null",
    "[1]",
]


def serialize_json(value, spacing):
    """Serialize a value to JSON, preserving the original text of numeric literals."""
    if isinstance(value, JsonNumber):
        return value.written
    if isinstance(value, dict):
        pairs = ((k, v) for k, v in value.items() if v is not ABSENT)
        members = (
            f"{json.dumps(k)}{spacing}:{spacing}{serialize_json(v, spacing)}"
            for k, v in pairs
        )
        return "{" + f",{spacing}".join(members) + "}"
    if isinstance(value, list):
        return (
            "["
            + ",".join(serialize_json(item, spacing) for item in value)
            + spacing
            + "]"
        )
    return json.dumps(value, ensure_ascii=bool(spacing))


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def rarely(self, edge_cases, default):
        return self.pick(edge_cases) if self.random.random() < 0.15 else default

    def field(self, pool):
        return self.rarely([ABSENT, None, self.pick(EDGE_CASE_VALUES)], self.pick(pool))

    def time(self):
        return (
            START_TIME_MS
            + self.random.randrange(12) * 900_000
            + self.rarely([-START_TIME_MS - 1, 1], 0)
        )

    def nested(self, factory):
        entries = self.some(lambda: self.rarely(EDGE_CASE_VALUES, factory()), 4)
        return self.field(
            [{"results": entries}] * 8 + [{"__deferred": {}}, {"results": factory()}]
        )

    def record(self, **pools):
        extra_fields = (
            "free",
            "Free",
            "a.b",
            "",
            "to_x",
            "exclude__x",
            "sourceTableRaw",
            "dataSource",
        )
        fields = {
            name: self.pick(EDGE_CASE_VALUES + DATES)
            for name in self.random.sample(extra_fields, 3)
        }
        return fields | {name: self.field(pool) for name, pool in pools.items()}

    def log_entry(self):
        timestamps = list(map(JsonNumber, NUMBERS))
        return self.record(
            RawExtIdColumn=["", *"abcdefghijklmnop"],
            RawDescriptionColumn=["leak", "", "a\nb"],
            RawStartDateTimeColumn=timestamps,
            RawEndDateTimeColumn=timestamps,
            RawAssetNameReferenceColumn=[
                *REFERENCES,
                *["P-1"] * 9,
                JsonNumber("42"),
                JsonNumber("1.50"),
            ],
        )

    def location(self):
        return self.record(
            Mandt=["1", "10"],
            Functionallocation=ASSET_NAMES,
            Superiorfunctionallocation=[*ASSET_NAMES, "", " ", "gone"],
            Maintobjectinternalid=["A", "B", "C", ""],
        )

    def equipment(self):
        return self.record(
            Mandt=["1", "100"], Equipment=ASSET_NAMES, Parentreference=REFERENCES
        )

    def work_center(self):
        return self.record(
            WorkCenterInternalID="123", WorkCenter=ASSET_NAMES, WorkCenterDesc=["crew"]
        )

    def notification(self):
        statuses = self.nested(
            lambda: self.record(StatusCode="12", StatusShortName=["A", ""])
        )
        return {"to_SystemStatus": statuses, "systemStatusCode": "own"} | self.record(
            Mandt="1",
            MaintenanceNotification="123456789",
            NotificationText=["Smoke seen", "lamp OUT", ""],
            NotificationType=["M1", "M2"],
            MaintPriority=["1", "4", ""],
            CreationDate=DATES,
            RequiredStartDate=DATES,
            RequiredEndDate=DATES,
            TechnicalObjectLabel=REFERENCES,
        )

    def workorder(self):
        order_ids = ["4000021", "4000220", "7", "7:1", ""]
        hours = ["1.5", "2", "0.0", "-1", "1.", "٣"]
        operation_pools = {
            "MaintenanceOrder": order_ids,
            "MaintenanceOrderOperation": "12345678",
            "OperationDescription": ["Weld tank", "a], b"],
            "OpErlstSchedldExecStrtDte": DATES,
            "TechnicalObjectLabel": REFERENCES,
            "FunctionalLocation": REFERENCES,
            "WorkCenter": ["MECH-1", ""],
            "ForecastedWorkQty": hours,
            "ConfirmationTotalQuantity": hours,
        }
        confirmation_pools = {
            "MaintenanceOrder": order_ids,
            "MaintOrderConf": "12",
            "MaintOrderConfCntrValue": "12",
            "OperationConfirmedEndDate": DATES,
            "TechnicalObjectLabel": REFERENCES,
        }
        item_pools = {
            "WorkOrder": order_ids,
            "ObjectNumber": ["1901", "19010"],
            "ObjectItem": EDGE_CASE_VALUES,
            "FunctionalLocation": ASSET_NAMES[:3],
            "Equipment": ASSET_NAMES[:3],
            "ProcessingIndicator": ["X"],
        }
        return self.record(
            Mandt="12",
            MaintenanceOrder=order_ids,
            MaintenanceNotification="1234",
            MaintOrdBasicStartDate=DATES,
            TechnicalObjectLabel=REFERENCES,
        ) | {
            "to_MaintOrderOperation": self.nested(
                lambda: self.record(**operation_pools)
            ),
            "to_WorkOrderConfirmations": self.nested(
                lambda: self.record(**confirmation_pools)
            ),
            "to_WorkOrderObjects": self.nested(lambda: self.record(**item_pools)),
        }

    def link(self):
        return f"https://alerts.example/?a={self.random.randrange(14)}&b"

    def raw_alert(self):
        area = {"areaDesc": self.field(REFERENCES), "polygon": self.field(POLYGONS)}
        return {"source:uri": self.field([self.link(), "elsewhere"])} | self.record(
            headline=["Gale"],
            description=["Stay in"],
            event=["Gale"],
            severity=["Minor"],
            effective=INSTANTS,
            expires=INSTANTS,
            area=[area],
        )

    def place(self):
        point = [JsonNumber("1.50"), JsonNumber("-2e1")]
        coordinate_pool = [
            point,
            point,
            point[:1],
            point * 2,
            ["1", "2"],
            [point[0], None],
        ]
        geometry = {"coordinates": self.field(coordinate_pool)}
        return self.record(name=ASSET_NAMES, feature=["Bay"], geometry=[geometry])

    def json_text(self, value):
        text = serialize_json(value, self.pick(["", "", " ", "\n "]))
        invalid_variants = [
            text[:-1],
            text + " x",
            text * 2,
            f"[{text}]",
            text.replace('"', "'"),
        ]
        duplicate_key_json = '{"free":"first",' + text[1:]
        return (
            self.pick([*invalid_variants, duplicate_key_json])
            if self.random.random() < 0.08
            else text
        )

    def xml_text(self, text):
        variants = [text[:-3], text + "x", text + "<a/>", text + "<!---->"]
        return self.rarely([*INVALID_BODIES, *variants], text)

    def response(self, number, body, **overrides):
        status = self.rarely([None, 199, 299, 300, 500], 200)
        return lakes.response(number, body, self.time(), status=status, **overrides)

    def maintenance_makers(self):
        return {
            "functional-location": self.location,
            "equipment": self.equipment,
            "workcenter": self.work_center,
            "notification": self.notification,
            "workorder": self.workorder,
        }

    def raw_rows(self):
        archived_entry = {"RawExtIdColumn": "a", "RawDescriptionColumn": ""}
        factories = [
            *[(("plant-extract", "log-entry"), self.log_entry)] * 3,
            *(
                (("sap-extract", name), factory)
                for name, factory in self.maintenance_makers().items()
            ),
            (("plant-archive", "log-entry"), lambda: archived_entry),
            (("met", "met-alerts-rss-items"), lambda: self.record(link=[self.link()])),
            (("met", "met-alerts-cap-items"), self.raw_alert),
            (("met", "locations"), self.place),
            (("", "a/b=%20 007"), self.record),
        ]
        keys = [
            "",
            " ",
            "A",
            "a",
            "11",
            "12",
            "1P-1",
            "id-1",
            "id-2",
            *"bcdefghijklmnopq",
        ]
        return [
            lakes.make_raw_row(
                write_id, table, self.pick(keys), self.json_text(factory()), self.time()
            )
            for write_id, (table, factory) in enumerate(factories * 40)
        ]

    def rest_responses(self):
        factories = [*self.maintenance_makers().items(), ("permit", self.record)]
        for response_id, (table, factory) in enumerate(factories * 8):
            results = self.field(
                [self.some(factory, 3)] * 4 + [factory(), [factory(), "x"], [None]]
            )
            body = self.rarely(
                [*INVALID_BODIES, '{"d":5}'],
                self.json_text({"d": {"results": results}}),
            )
            yield self.response(response_id, body, raw_table=table)

    def feed_polls(self):
        def make_item():
            xml_fragments = ["<title><![CDATA[ <b>&</b>]]> x</title>", "<title/>"]
            xml_fragments += ["<author>&#229;</author>"]
            guid = f'<guid isPermaLink="false"> {self.pick("abAB ")}\n</guid>'
            link = self.rarely([None, "", f" {self.link()} "], self.link())
            children = self.some(lambda: self.pick(xml_fragments), 2)
            return element(
                "item", self.rarely([""], guid), *children, link=link, title="first"
            )

        bodies = [lakes.feed(*self.some(make_item, 4)) for _ in range(30)] + ["<rss/>"]
        return [
            self.response(poll_id, self.xml_text(body))
            for poll_id, body in enumerate(bodies)
        ]

    def cap_fetches(self):
        def make_text():
            return self.pick([None, "", " padded\n", "a<b & 🔧", "007"])

        def make_info():
            return element(
                "info",
                *self.some(
                    lambda: element(
                        "parameter", valueName=make_text(), value=make_text()
                    ),
                    2,
                ),
                *self.some(lambda: element("area", areaDesc=make_text()), 2),
                language=self.pick(["en-GB", "EN-gb", "no", "en-GB ", None]),
                headline=make_text(),
                event=make_text(),
                web=make_text(),
                effective=self.pick(INSTANTS),
            )

        def make_identifier():
            return f"id-{self.random.randrange(30)}"

        for fetch_id in range(45):
            references = self.some(
                lambda: self.rarely(["a,b", "a,b,c,d"], f"s,{make_identifier()},t"), 2
            )
            body = lakes.alert(
                self.rarely([None, ""], make_identifier()),
                *(make_info() for _ in range(self.pick([0, 1, 2, 2, 2, 3, 3]))),
                msgType=self.pick(["Update", None]),
                references="\n ".join(references) or None,
            )
            yield self.response(fetch_id, self.xml_text(body), url=self.link())

    def links(self):
        return self.rarely(
            [None], self.some(lambda: self.pick([None, 0, 0, 1, 2, 9, 30, 999]), 3)
        )

    def entries(self, **pools):
        sampled = {
            key: self.rarely([None, ABSENT], self.pick(pool))
            for key, pool in pools.items()
        }
        return self.rarely(
            [None], {k: v for k, v in sampled.items() if v is not ABSENT}
        )

    def assets(self):
        prefixes = ("sap.floc:", "sap.eq:", "tag:", "location:")
        external_ids = [prefix + name for prefix in prefixes for name in ASSET_NAMES]
        external_ids += ["synthetic:workCenterRoot", "location:a"]
        for asset_id, external_id in enumerate(external_ids):
            labels = self.some(
                lambda: self.pick([*lakes.LABELS, "label:EQUIPMENT", None]), 4
            )
            yield lakes.asset(
                asset_id,
                self.pick([*ASSET_NAMES, "", "()", "2A SKID 7 KJØLER", "X X"]),
                self.pick([1, 2, 2**62]),
                external_id=external_id,
                parent_external_id=self.rarely(
                    [None, None, "gone", external_id], self.pick(external_ids)
                ),
                label_refs=self.rarely([None], labels),
                metadata=self.entries(
                    FACILITY=["ULA", "ULA", "ula"],
                    MainWorkCenter=["", " ", "\t", " MECH "],
                    latitude=["0.31", "1.73", "-2.57", "3.49", "1e0"],
                    longitude=["0.29", "2.11", "-1.37", "3.91", "2000"],
                ),
                data_set_id=self.rarely([None, 77], 4),
            )

    def clean_events(self):
        prefixes = ["source-name:", "sap.notification:", "sap.wo:", "sap.wo.operation:"]
        prefixes += ["sap.wo.object:", "SAP.WO:", "sap_wo:"]
        suffixes = ("a", "1", "2", "7", "7:1", "7:9", "", "8:1")
        external_ids = [prefix + suffix for prefix in prefixes for suffix in suffixes]
        for event_id, external_id in enumerate(external_ids):
            lineage_pools = {
                "source:upstreamDataSource": [
                    f"Raw: plant-extract.log-entry.{k}" for k in "abz"
                ],
                "source:lastUpdatedTime": [str(self.time()), "9" * 19, "1\n", "-5"],
            }
            yield lakes.event(
                event_id,
                external_id,
                description=self.pick([None, "stored"]),
                start_time=self.rarely([None], self.time()),
                end_time=self.rarely([None, 2**63 - 1], self.time() + 3_600_000),
                event_type=self.pick([None, "", "x"]),
                event_subtype=self.rarely(
                    [None], self.pick(["notification", "workorder"])
                ),
                metadata=self.entries(
                    RawAssetNameReferenceColumn=REFERENCES,
                    free=["old"],
                    **lineage_pools,
                ),
                asset_ids=self.links(),
                data_set_id=self.pick([None, 1, 88]),
            )

    def stored_files(self):
        file_names = ["D-1.a.pdf", "D-2", " D-3.toolong", "...", "D-1.pdf\n", "D.å"]
        words = [*ASSET_NAMES, "PT-0001-A", "(D-1)", "D-2.", "D-22"]
        words += ["SKID\n7 [KJØLER]", "X X X", "xP-1", "P-1²"]

        def make_page_text():
            return self.rarely([None], " ".join(self.some(lambda: self.pick(words), 2)))

        for file_id in range(40):
            pages = self.some(make_page_text, 2)
            metadata_pools = {
                "DOCUMENT TYPE CODE": ["XB"] * 9 + ["XB "],
                "contextInteractivePnIdSourceDocExtId": ["doc:1", "doc:2", ""],
                "contextInteractivePnIdSourceDocUploadedTime": ["5", "-1", "05"],
                "files:name": ["x"],
            }
            yield {
                "file_id": file_id,
                "external_id": self.rarely([None, ""], f"doc:{file_id % 4}"),
                "file_name": self.pick(file_names),
                "mime_type": self.rarely([None, "Application/PDF"], "application/pdf"),
                "source_system": self.pick([None, "", "archive"]),
                "uploaded_time": self.pick([None, 5]),
                "asset_ids": self.links(),
                "metadata": self.entries(**metadata_pools),
                "data_set_id": self.pick([3, 3, 3, 3, 5]),
                "page_count": self.rarely([None, 50, 51], 2),
                "page_texts": self.rarely([None], pages),
                "file_bytes": self.rarely(
                    [None, b"", b"%PDF", b" %PDF-"], b"%PDF-\xff"
                ),
            }

    def diagram_results(self):
        def make_page():
            images = {name: self.pick([None, b"", b"image"]) for name in ("svg", "png")}
            return self.rarely([None], {"page": self.pick([None, 1, 2]), **images})

        for result_id in range(60):
            yield {
                "result_id": result_id,
                "file_id": self.random.randrange(42),
                "created_time": self.pick([1, 2]),
                "convert_results": self.rarely([None], self.some(make_page, 4)),
            }

    def job_runs(self):
        for run_id in range(90):
            yield {
                "run_id": run_id,
                "job_name": self.rarely(
                    [f"rare-{run_id}"], self.pick(["load", "Load"])
                ),
                "created_time": self.time(),
                "run_status": self.pick(
                    ["SUCCESS", "FAILURE", "FAILURE", "SEEN", "success"]
                ),
                "duration_seconds": self.pick([None, 0.1, 2.5]),
                "elements_processed": self.pick([None, 3]),
            }

    def state_marks(self):
        midpoint_ms = START_TIME_MS + 5 * 900_000
        watermarks = [
            ("statestore:rss-met-alerts", "met", "met-alerts-rss-items", midpoint_ms),
            (
                "statestore:my-raw-to-clean-pipeline",
                "plant-extract",
                "log-entry",
                midpoint_ms,
            ),
            ("second", "plant-extract", "log-entry", None),
            ("future", "sap-extract", "equipment", 2**63 - 1),
            ("no rows", "sap-extract", "permit", -7),
        ]
        return [
            dict(zip(lakes.SCHEMAS["state_marks"].names, row, strict=True))
            for row in watermarks
        ]

    def tables(self):
        """Return all tables as shuffled lists of dicts, with duplicate rows in the log tables."""
        log_tables = ("raw_rows", "rest_responses", "feed_polls", "cap_fetches")
        log_tables += ("diagram_results", "job_runs")
        tables = {}
        for name in (
            *log_tables,
            "assets",
            "clean_events",
            "stored_files",
            "state_marks",
        ):
            rows = tables[name] = list(getattr(self, name)())
            rows += (
                self.random.sample(rows, len(rows) // 8) if name in log_tables else []
            )
            self.random.shuffle(rows)
        for name, rows in build_handcrafted_rows().items():
            tables[name] += rows
        return tables


def build_handcrafted_rows():
    """Build cases rare in random data: a linked scrapped subtree, and adjacent or nested alerts."""
    root_external_id = "synthetic:unassignedEquipmentRoot"
    alerts = [
        {
            "effective": f"2024-01-17T{start:02}:00:00Z",
            "expires": f"2024-01-17T{end:02}:00:00Z",
            "area": {"polygon": "-9,-9 -9,9 9,9 9,-9 -9,-9"},
        }
        for start, end in (
            (1, 5),
            (1, 5),
            (2, 3),
            (5, 7),
            (6, 9),
            (10, 11),
            (12, 12),
            (14, 13),
        )
    ]
    return {
        "assets": [
            lakes.asset(500, "Unassigned equipment", external_id=root_external_id),
            lakes.asset(501, "scrapped skid", parent_external_id=root_external_id),
            lakes.asset(502, "scrapped pump", parent_external_id="asset:501"),
        ],
        "clean_events": [lakes.event(500, "permit:1", asset_ids=[502, None, 502])],
        "raw_rows": [
            lakes.make_raw_row(
                1000 + i,
                ("met", "met-alerts-cap-items"),
                f"storm-{i}",
                alert,
                START_TIME_MS,
            )
            for i, alert in enumerate(alerts)
        ],
    }
