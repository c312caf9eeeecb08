"""A small, seeded dataset for all input tables in which nearly every row is an edge case.

All names, addresses, numbers and malformed strings are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

MAIN_FORM_ID = "visit-feedback-main"
MAIN_FORM_COLUMNS = {
    **dict.fromkeys(["record_number", "full_name", "contact_email"], "string"),
    **dict.fromkeys(["birth_date", "age_years"], "string"),
    **dict.fromkeys(["overall_rating", "recommend_score", "parking_rating"], "integer"),
    **{"wait_minutes": "integer", "would_return": "string"},
    **{"follow_up_date": "date", "ideas": "string"},
}
REGISTERED_FORM_IDS = [
    MAIN_FORM_ID,
    "",
    "Form-1",
    "form 'quoted'",
    "😀" * 31,
    "x" * 30,
    *(f"form-{number}" for number in range(18)),
]
UNREGISTERED_FORM_IDS = [
    "FORM-1",
    "form-1 ",
    "new-1",
    "new-2",
    "new-3",
    "new 4",
    "n" * 45,
]
TARGET_TABLES = [
    "visits",
    "visits",
    "Visits",
    "staff",
    "",
    "007",
    "ünï/cödé=%",
    "t" * 300,
]
DEPARTMENTS = ["Heart", "Lung", "heart", "", None]
QUESTION_IDS = [f"q{number}" for number in range(9)] + ["Q1", "", "a.b", "ideas"]
FIELD_NAMES = [
    *(
        "record_number",
        "contact_email",
        "contact_phone",
        "insurance_number",
        "full_name",
    ),
    *(
        "overall_rating",
        "overall_rating",
        "recommend_score",
        "would_return",
        "follow_up_date",
    ),
    *(
        "age_years",
        "ideas",
        "form_id",
        "row_id",
        "cells",
        "layout",
        "q2",
        "Your name?",
        "9lives",
    ),
]
TITLES = [
    *FIELD_NAMES,
    *(
        "NAME",
        "Surname",
        "name_of_ward",
        "éname",
        "E-Mail or phone",
        "date  of birth",
        "DOB/MRN",
    ),
    *("Postal code", "ſsn", "Admission date\n", "it's", ""),
]
VALUES = [
    *(
        "",
        " ",
        "1",
        "3",
        "4",
        "7",
        "9",
        "10",
        "11",
        " 4\n",
        "+4",
        "-5",
        "-0",
        "4.5",
        "3_4",
        "3__4",
    ),
    *(
        "104",
        "٣",
        "9" * 18,
        "9" * 19,
        "No",
        "No",
        "Maybe",
        "no",
        "Yes ",
        "N/A",
        "V6B 3K9",
        "é 😀ab",
    ),
    *(
        "1987-05-21",
        " 1987-12-31T10:00",
        "2025-02-30",
        "2024-99x",
        "01/15/2024",
        "0950-01-01",
    ),
    *('["b","a","b"]', ' [ "a" , "\\u00e9" ] ', "[]", '["a",1]', '["a"] x', '["\\q"]'),
    "[REDACTED]",
    *(
        "RN-12345678",
        "rn-123456789",
        "RN-1234567",
        "a@b.cd",
        "write to x1@mail.example",
        "@b.cd",
    ),
    *(
        "+1 234-5678 9",
        "+1  23456789",
        '"a",\\"b\\\r\nc\rd\n',
        "\\",
        "#1",
        "null",
        "z" * 5_000,
    ),
    *(f"subject-{number}" for number in range(25)),
]
VALID_TIMESTAMPS = [
    *("2026-03-05T10:00:00", "2026-03-05T10:00:00.5Z", "2024-12-31T23:30:00-05:00"),
    *(
        "2023-01-01T00:00:00Z",
        "2023-01-01T05:29:59.999999+05:30",
        "2025-12-31T23:59:59.123456",
    ),
    *("2019-04-01T00:00:00", "2019-03-31T23:59:59", "2026-01-04T00:00:00+00:00"),
    *("2025-03-09T02:30:00", "2025-03-09T02:35:00", "2025-03-09T02:45:00.000001"),
    *("1969-12-31T23:59:59.5", "2024-06-01T00:00:00+23:00"),
]
INVALID_TIMESTAMPS = [
    "",
    "today",
    "2025-02-30T10:00:00",
    "2025-01-01 10:00:00",
    "2025-01-01T24:00:00",
]
NON_STRING_VALUES = [None, 5, 2.5, True, False, [], {}, ["a", 1], {"k": [None]}]
NON_OBJECT_PAYLOADS = [None, "", "{", "{'a':1}", "{} {}", "null", "[]", "7", '"text"']
BASE_TIME = datetime(2026, 3, 1, tzinfo=UTC)


class EdgeCaseTableBuilder:
    """Builds the rows of each input table as dicts."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.stored: list[dict] = []

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-50, 10 * count), count)

    def form_id(self) -> str:
        return (
            MAIN_FORM_ID
            if self.sometimes(0.3)
            else self.pick(REGISTERED_FORM_IDS + UNREGISTERED_FORM_IDS)
        )

    def moment(self, days: int = 31) -> datetime:
        return BASE_TIME + timedelta(hours=6 * self.random.randrange(4 * days))

    def spoiled(self, record: dict, corruption_rate: float) -> dict:
        """Return a copy of the record with keys randomly dropped, added or given another value type."""
        result = {}
        for key, value in record.items():
            if not self.sometimes(corruption_rate):
                result[key] = value
            elif self.sometimes(0.6):
                result[key] = self.pick([*NON_STRING_VALUES, ""])
        return result | ({"extra": 1} if self.sometimes(corruption_rate) else {})

    def as_json(self, value: object, corruption_rate: float = 0.05) -> str | None:
        if self.sometimes(corruption_rate):
            return self.pick([*NON_OBJECT_PAYLOADS, json.dumps(value)[:-1]])
        format_options = self.pick(
            [{}, {"separators": (",", ":"), "ensure_ascii": False}, {"indent": 1}]
        )
        return json.dumps(value, **format_options)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        self.random.shuffle(rows)
        return rows

    def rule(self) -> dict | None:
        if self.sometimes(0.03):
            return None
        flags = ("link_records", "need_original", "need_aggregates", "deprecated")
        methods = ["hash", "generalize"] * 4 + [
            "redact",
            "encrypt",
            "mask",
            "remove",
            "none",
        ]
        return {
            "question_id": self.pick([*QUESTION_IDS, None]),
            "field_name": self.pick([*FIELD_NAMES, None]),
            "contains_phi": self.pick([True, True, False, None]),
            "deid_method": self.pick([*methods, "Hash", "", None]),
            "field_type": self.pick(["date", "age", "age", "year", None]),
            "question_text": self.pick([*TITLES, None]),
            "data_type": self.pick(["string", "integer", "date", "Integer", None]),
            "sensitivity": self.pick(
                [
                    "direct_identifier",
                    "quasi_identifier",
                    "non_sensitive",
                    "secret",
                    None,
                ]
            ),
            "granularity": self.pick(
                [
                    "year",
                    "quarter",
                    "month",
                    "decade",
                    "range_5",
                    "prefix_3",
                    "prefix_4",
                ]
                + ["age", "", None, None]
            ),
            "replacement": self.pick(["", "(gone)", None]),
            "deprecated_date": self.pick([date(2025, 6, 1), None]),
        } | {flag: self.pick([True, False, None]) for flag in flags}

    def form_registry(self) -> list[dict]:
        form_ids = REGISTERED_FORM_IDS + self.random.choices(
            REGISTERED_FORM_IDS[1:], k=10
        )
        statuses = (
            ["active"] * 4 + ["pending_review"] * 3 + [None, "inactive", "Active", ""]
        )
        entries = [
            {
                "entry_no": entry_no,
                "form_id": form_id,
                "form_name": self.pick(
                    ["Visit", "Staff", "visit", "", f"Form {form_id}"]
                ),
                "target_table": self.pick(TARGET_TABLES),
                "status": self.pick(statuses),
                "department": self.pick(DEPARTMENTS),
                "owner_email": self.pick(["owner@staff.example", None]),
                "created_date": self.pick([date(2026, 1, 31), date(2027, 1, 1), None]),
                "field_rules": self.some(self.rule, self.pick([1, 6, 20])),
            }
            for entry_no, form_id in zip(self.ids(len(form_ids)), form_ids, strict=True)
        ]
        hash_rule = {"contains_phi": True, "deid_method": "hash"}
        main_rules = {
            "overall_rating": {"data_type": "integer"},
            "would_return": {},
            "recommend_score": {},
            "follow_up_date": {"data_type": "date"},
            "record_number": hash_rule,
            "contact_email": hash_rule,
            "age_years": {
                "contains_phi": True,
                "deid_method": "generalize",
                "field_type": "age",
            },
        }
        entries[0]["status"] = None
        entries[0]["field_rules"] += [
            {"question_id": f"q{number}", "field_name": name, **attributes}
            for number, (name, attributes) in enumerate(main_rules.items())
        ]
        return entries

    def body(self) -> dict:
        metadata = {
            "responder": "p@mail.example",
            "submitDate": VALID_TIMESTAMPS[0],
            "responseId": "r1",
        }
        answers = {
            self.pick([*QUESTION_IDS, "@etag", "Responder"]): self.pick(
                VALUES + NON_STRING_VALUES
            )
            for _ in range(self.pick([0, 1, 5, 12]))
        }
        return self.spoiled(metadata, 0.3) | answers

    def envelope(self) -> dict:
        def make_answer() -> object:
            question_id = self.pick(QUESTION_IDS)
            answer = {
                "question_id": question_id,
                "question": "",
                "answer": self.pick(VALUES),
            }
            return (
                self.pick(NON_STRING_VALUES)
                if self.sometimes(0.01)
                else self.spoiled(answer, 0.01)
            )

        optional_fields = {
            "response_id": self.pick(["", "raw-1", "Raw-1", "7", " 7"]),
            "submitted_at": self.pick(
                [*VALID_TIMESTAMPS * 3, *INVALID_TIMESTAMPS, None, 1772369847, -1.25]
            ),
            "respondent_email": self.pick(["", "A@mail.example"]),
            "answers": self.some(make_answer, 9),
            "raw_response": self.pick(
                [self.body(), self.body(), self.body(), {}, None]
            ),
        }
        included_fields = {
            key: value for key, value in optional_fields.items() if self.sometimes(0.65)
        }
        return self.spoiled({"form_id": self.form_id(), **included_fields}, 0.03)

    def deliveries(self) -> list[dict]:
        return self.with_copies(
            [
                {
                    "delivery_id": delivery_id,
                    "received_at": self.moment(),
                    "payload": self.as_json(self.envelope()),
                }
                for delivery_id in self.ids(500)
            ]
        )

    def raw_responses(self) -> list[dict]:
        def make_field() -> dict:
            name = self.pick(
                FIELD_NAMES + QUESTION_IDS + ["would_return", "overall_rating"] * 3
            )
            is_choice = name in ("would_return", "overall_rating") and self.sometimes(
                0.5
            )
            value = self.pick(["No", "2"] if is_choice else VALUES)
            return self.spoiled({"field_name": name, "value": value}, 0.004)

        self.stored = [
            {
                "row_id": row_id,
                "target_table": self.pick(TARGET_TABLES),
                "response_id": str(self.random.randrange(25)),
                "form_id": self.form_id(),
                "submitted_at": self.pick(VALID_TIMESTAMPS + INVALID_TIMESTAMPS),
                "respondent_email": self.pick(["", "anonymous", "A@mail.example"]),
                "ingested_at": self.pick(VALID_TIMESTAMPS + INVALID_TIMESTAMPS),
                "fields_json": self.as_json(self.some(make_field, 12), 0.03) or "",
            }
            for row_id in self.ids(600)
        ]
        return self.stored

    def source_responses(self) -> list[dict]:
        response_ids = [*map(str, range(35)), "", "raw-1", 'a"b']
        keys = {(self.form_id(), self.pick(response_ids)) for _ in range(300)}
        return self.with_copies(
            [
                {
                    "form_id": form_id,
                    "response_id": response_id,
                    "submitted_at": self.moment(4) - timedelta(days=3),
                    "body": self.as_json(self.body(), 0.1) or '{}, "form_id": "form-1"',
                }
                for form_id, response_id in sorted(keys)
            ]
        )

    def webhook_notices(self) -> list[dict]:
        def make_entry() -> dict | None:
            valid_entry = {
                "resource_data": {"response_id": str(self.random.randrange(30))}
            }
            return self.pick(
                [valid_entry] * 8
                + [None, {"resource_data": None}, {"resource_data": {}}]
            )

        return self.with_copies(
            [
                {
                    "notice_id": notice_id,
                    "form_id": self.form_id(),
                    "received_at": self.moment(),
                    "entries": (
                        None if self.sometimes(0.05) else self.some(make_entry, 6)
                    ),
                }
                for notice_id in self.ids(100)
            ]
        )

    def registration(self) -> dict:
        form_id = self.form_id()
        url_templates = [
            "/r/{}",
            "/r/{}?id=",
            "/p?id={}#id=x",
            "/r/old?fid=1&id=&id={}&id=x",
            "/p?ID={}",
        ]
        url_templates += [
            "/p?a=b c&id={}%zz+%41",
            "/p#/r/{}",
            "/p?next=/r/{}",
            "/r//r/{}/x",
        ]
        values = {
            "form_url": self.pick(["https://r", "https://forms.example", ""])
            + self.pick(url_templates).format(form_id),
            "description": self.pick(
                ["", " \t", " Ward 3: Pain! ", "Ünï", "😀" * 49 + "ab", "A_b"]
            ),
            "has_phi": self.pick(
                [" YES\n", "true", "1", "No", "Y", "", 0, 0.0, *NON_STRING_VALUES]
            ),
        }
        if self.sometimes(0.6):
            return self.spoiled(values, 0.08) | self.pick(
                [{}, {}, {"raw_response": {}}]
            )
        answers = dict(
            zip("zya", list(values.values())[: self.pick([0, 1, 3, 3])], strict=False)
        )
        return {
            "raw_response": {"responder": "o@staff.example", "@etag": "1", **answers}
        }

    def edit(self) -> dict:
        rule = self.rule() or {}
        keys = (
            "question_id",
            "field_name",
            "contains_phi",
            "deid_method",
            "field_type",
        )
        action = self.pick(
            ["upsert", "upsert", "upsert", "deprecate", "deprecate", "delete"]
        )
        return {"form_id": self.form_id(), "action": action} | {
            k: rule.get(k) for k in keys
        }

    def admin_requests(self) -> list[dict]:
        kinds = ["edit"] * 12 + ["register"] * 6 + ["activate"] * 5 + ["remove", "Edit"]

        def make_request(request_id: int, kind: str) -> dict:
            if kind == "register":
                body = self.registration()
            else:
                form_ref = {
                    "form_id": self.pick(
                        REGISTERED_FORM_IDS[1:] + UNREGISTERED_FORM_IDS
                    )
                }
                body = self.spoiled(self.edit() if kind == "edit" else form_ref, 0.05)
            return {
                "request_id": request_id,
                "received_at": self.moment(),
                "request_kind": kind,
                "body": self.as_json(body),
            }

        sampled_kinds = ["erase"] * 5 + self.random.choices(kinds, k=695)
        return [
            make_request(*pair)
            for pair in zip(self.ids(700), sampled_kinds, strict=True)
        ]

    def registry_files(self) -> list[dict]:
        def make_document(corruption_rate: float) -> dict:
            def make_list(factory) -> list:
                items = [
                    self.spoiled(item, corruption_rate)
                    for item in self.some(factory, 4)
                ]
                return items + (
                    [self.pick(NON_STRING_VALUES)]
                    if self.sometimes(corruption_rate)
                    else []
                )

            def make_field() -> dict:
                return {
                    "question_id": self.pick(QUESTION_IDS),
                    "field_name": self.pick(FIELD_NAMES),
                    "contains_phi": self.sometimes(0.5),
                    "deid_method": self.pick(["hash", "encrypt", None]),
                    "field_type": self.pick(["age", "Age", None]),
                }

            def make_entry() -> dict:
                return {
                    "form_id": self.form_id(),
                    "form_name": self.pick(["Visit", ""]),
                    "target_table": self.pick([*TARGET_TABLES, "visits\n"]),
                    "status": self.pick(["active", "inactive", "paused"]),
                    "fields": make_list(make_field),
                }

            return self.spoiled({"forms": make_list(make_entry)}, corruption_rate)

        return [
            {
                "file_id": file_id,
                "uploaded_at": self.moment(),
                "document": self.as_json(
                    make_document(self.pick([0, 0.02, 0.15])), 0.1
                ),
            }
            for file_id in self.ids(80)
        ]

    def deployed_flows(self) -> list[dict]:
        names = [
            "Intake - Visit",
            "Intake - Staff",
            "intake - visit",
            "Intake - ",
            None,
        ]
        return [
            {
                "flow_no": flow_no,
                "display_name": self.pick([*names, f"Intake - Form {self.form_id()}"]),
                "flow_state": self.pick(["Started", "Stopped", None]),
            }
            for flow_no in self.ids(25)
        ]

    def fetch(self, snapshot_id: int) -> dict:
        status = self.pick([200] * 12 + [404, 403, 500, None])
        return {
            "snapshot_id": snapshot_id,
            "fetched_at": self.moment(6),
            "fetch_status": status,
        }

    def value_list(self, factory) -> str | None:
        items = self.some(factory, 9) + (
            [self.pick(NON_STRING_VALUES)] if self.sometimes(0.05) else []
        )
        return self.as_json(self.spoiled({"value": items}, 0.08))

    def form_snapshots(self) -> list[dict]:
        def make_question() -> dict:
            details = {
                "title": self.pick(TITLES),
                "type": self.pick(["text"] * 4 + ["date"]),
            }
            return self.spoiled({"id": self.pick(QUESTION_IDS)}, 0.01) | self.spoiled(
                details, 0.1
            )

        return self.with_copies(
            [
                self.fetch(snapshot_id)
                | {
                    "form_id": self.form_id(),
                    "questions_json": self.value_list(make_question),
                    "metadata_json": self.as_json(
                        self.spoiled({"title": " T ", "description": "é"}, 0.2), 0.2
                    ),
                }
                for snapshot_id in self.ids(200)
            ]
        )

    def role_snapshots(self) -> list[dict]:
        def make_assignment() -> dict:
            principal = {
                "id": self.pick(
                    ["svc", "grp-quality-office", "", *(f"u{n}" for n in range(9))]
                ),
                "displayName": self.pick(
                    ["IT-Admins", "it-admins", "d'Arc", "{role}", "%s"]
                ),
                "type": self.pick(["User", "Group"]),
            }
            roles = ["Viewer", "Viewer", "Member", "Contributor", "admin"]
            role = self.pick(roles + ["Admin"] * 3 * (principal["id"] in ("u1", "")))
            return self.spoiled(
                {"principal": self.spoiled(principal, 0.1), "role": role}, 0.05
            )

        return self.with_copies(
            [
                self.fetch(snapshot_id)
                | {
                    "workspace_id": self.pick(
                        ["busy"] * 5 + [f"w{n}" for n in range(10)]
                    ),
                    "department": self.pick(DEPARTMENTS),
                    "service_principal_id": self.pick(["svc", "svc", "", None]),
                    "assignments_json": self.value_list(make_assignment),
                }
                for snapshot_id in self.ids(150)
            ]
        )

    def telemetry(self) -> dict:
        midnight = BASE_TIME + timedelta(days=self.pick([-3, 1, 7, 23, 24, 25, 30, 30]))
        logged_at = midnight + timedelta(seconds=self.pick(range(-900, 900, 150)))
        dimensions = {
            "form_id": self.form_id(),
            "b": None,
            "a=": "1",
            "a": "é",
            "Z": "",
        }
        return {
            "operation_id": self.pick(["busy"] * 40 + [f"op{n}" for n in range(120)]),
            "logged_at": logged_at - timedelta(microseconds=self.pick([0, 0, 1])),
            "success": self.pick([True] * 8 + [False, None]),
            "duration_ms": self.pick(
                [None, float("nan"), float("inf"), -1.0, 0.0, 30_000.0]
                + [self.random.randrange(200_000) / 2] * 6
            ),
            "custom_dimensions": self.pick(
                [dimensions] * 8 + [None, {}, {"form_id": None}]
            ),
        }

    def app_requests(self) -> list[dict]:
        functions = ["process-response"] * 6 + ["Process-Response", "", None]
        return self.with_copies(
            [
                self.telemetry()
                | {
                    "function_name": self.pick(functions),
                    "result_code": self.pick(["200", "403", "500", "503", "5", None]),
                }
                for _ in range(700)
            ]
        )

    def app_logs(self) -> list[dict]:
        messages = [
            "SCHEMA change Detected",
            "Schema changes detected",
            "x\nrbac Violation",
            None,
        ]
        messages += [
            "RBAC  violation",
            "schema mismatch: Unmapped question",
            "unmapped questions",
        ]
        return self.with_copies(
            [
                self.telemetry()
                | {
                    "item_type": self.pick(
                        ["trace", "trace", "dependency", "exception", "Trace"]
                    ),
                    "message": self.pick(messages),
                    "severity_level": self.pick([1, 2, 3, None]),
                    "dependency_name": self.pick(
                        ["table-write", "registry-read", None]
                    ),
                }
                | self.pick([{}] * 9 + [{"operation_id": None}])
                for _ in range(500)
            ]
        )

    def derived_row(self) -> dict:
        """Return a random raw row with some of its column values taken from another row."""
        row = self.pick(self.stored)
        other_row = self.pick(self.stored) | {"row_id": 10**9}
        merged_row = {
            key: (other_row if self.sometimes(0.1) else row)[key] for key in row
        }
        return {"raw_row_id": merged_row.pop("row_id")} | merged_row

    def curated_responses(self) -> list[dict]:
        rows = self.with_copies([self.derived_row() for _ in range(400)])
        return [
            row | {"curated_id": n}
            for row, n in zip(rows, self.ids(len(rows)), strict=True)
        ]

    def encrypted_answers(self) -> list[dict]:
        ciphertexts = [
            None,
            "",
            "k2020",
            "k2020:",
            "k2020:0",
            "k2020:" + "00" * 28,
            "K2020:00",
            "a/b:00",
        ]
        return [
            self.derived_row()
            | {
                "answer_id": answer_id,
                "field_name": self.pick(FIELD_NAMES),
                "encrypted_at": self.moment() - timedelta(days=self.pick([0, 3_000])),
                "ciphertext": self.pick(ciphertexts),
            }
            for answer_id in self.ids(200)
        ]

    def rejected_deliveries(self) -> list[dict]:
        return [
            {
                "rejection_id": rejection_id,
                "received_at": self.moment() - timedelta(days=self.pick([0, 2_540])),
                "status_code": self.pick([400, 404, None]),
                "payload": self.as_json(self.envelope(), 0.4),
            }
            for rejection_id in self.ids(300)
        ]
