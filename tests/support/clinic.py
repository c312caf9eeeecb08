"""A minimal form registry and builders for its responses and requests. All personal data is synthetic."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import make_df

BASE_TIME = datetime(2026, 3, 2, 12, tzinfo=UTC)

VISIT_RULES = [
    {
        "question_id": "q1",
        "field_name": "name",
        "contains_phi": True,
        "deid_method": "redact",
    },
    {"question_id": "q2", "field_name": "rating", "data_type": "integer"},
]


def entry(
    form_id: str, status: str = "active", rules: list[dict] = VISIT_RULES, **other
) -> dict:
    base_fields = {
        "form_id": form_id,
        "form_name": form_id.title(),
        "target_table": "visits",
    }
    return base_fields | {"status": status, "field_rules": rules} | other


def registry(spark: SparkSession, *entries: dict) -> DataFrame:
    entries = entries or (
        entry("visit"),
        entry("staff", rules=VISIT_RULES[1:], target_table="staff"),
        entry("pending", "pending_review"),
        entry("closed", "inactive"),
    )
    rows = [row | {"entry_no": entry_no} for entry_no, row in enumerate(entries)]
    return make_df(spark, rows, "form_registry")


def payload(form_id: str, response_id: str = "", **answers: str) -> str:
    answer_records = [
        {"question_id": question_id, "question": "", "answer": answer}
        for question_id, answer in answers.items()
    ]
    envelope = {
        "form_id": form_id,
        "response_id": response_id,
        "answers": answer_records,
    }
    return json.dumps(envelope | {"respondent_email": "ann@mail.example"})


def deliveries(spark: SparkSession, payloads: dict[int, str | None]) -> DataFrame:
    return make_df(
        spark,
        [(delivery_id, BASE_TIME, text) for delivery_id, text in payloads.items()],
        "deliveries",
    )


def requests(spark: SparkSession, *kinds_and_bodies: tuple[str, dict]) -> DataFrame:
    rows = [
        (n, BASE_TIME, kind, json.dumps(body))
        for n, (kind, body) in enumerate(kinds_and_bodies, 1)
    ]
    return make_df(spark, rows, "admin_requests")


def register(form_id: str, has_phi: object, description: str = "") -> tuple[str, dict]:
    form_url = f"https://forms.example/p?id={form_id}"
    return "register", {
        "form_url": form_url,
        "description": description,
        "has_phi": has_phi,
    }


def upsert(form_id: str, question_id: str, field_name: str, **rule) -> tuple[str, dict]:
    base_fields = {
        "form_id": form_id,
        "question_id": question_id,
        "field_name": field_name,
    }
    return "edit", {"action": "upsert"} | base_fields | rule


def make_raw_row(
    row_id: int, form_id: str, fields: dict[str, str], **other: str
) -> dict:
    field_records = [
        {"field_name": name, "value": value} for name, value in fields.items()
    ]
    return {
        "row_id": row_id,
        "target_table": "visits",
        "response_id": str(row_id),
        "form_id": form_id,
        "submitted_at": BASE_TIME.isoformat(),
        "respondent_email": "ann@mail.example",
        "ingested_at": BASE_TIME.isoformat(),
        "fields_json": json.dumps(field_records),
    } | other
