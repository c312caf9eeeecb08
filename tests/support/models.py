"""Row-by-row Python reference models for queries that cannot be expressed in SQL."""

import copy
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import unquote_plus, urlsplit

from tests.support.tables import read_rows

INVALID_JSON = object()
WHITESPACE = " \t\r\n"
ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", re.ASCII
)


class Number:
    """A JSON number that preserves its original text representation."""

    def __init__(self, text: str) -> None:
        self.text = text

    def __bool__(self) -> bool:
        return float(self.text) != 0


def parse(text: str | None) -> object:
    """Parse strict JSON, returning ``INVALID_JSON`` on failure."""
    try:
        return json.loads(
            text, parse_int=Number, parse_float=Number, parse_constant=int
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def compact(value: object) -> str:
    if isinstance(value, Number):
        return value.text
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def get_string_or_none(value: object) -> str | None:
    return value if isinstance(value, str) else None


def extract_body_answers(body: dict) -> list[tuple[str, str]]:
    def stringify(value: object) -> str:
        if value is None:
            return ""
        return str(value) if isinstance(value, str | bool) else compact(value)

    metadata_pattern = re.compile(r"responder|submitDate|responseId|@.*", re.DOTALL)
    return [
        (key, stringify(value))
        for key, value in body.items()
        if not metadata_pattern.fullmatch(key)
    ]


def is_iso_timestamp(value: object) -> bool:
    try:
        return bool(
            ISO_TIMESTAMP_PATTERN.fullmatch(value) and datetime.fromisoformat(value)
        )
    except (TypeError, ValueError):
        return False


def find_validation_errors(envelope: object) -> list[str]:
    if not isinstance(envelope, dict):
        return ["not_json" if envelope is INVALID_JSON else "payload"]
    submitted_at = envelope.get("submitted_at")
    answers = envelope.get("answers", [])
    checks = {
        "form_id": isinstance(envelope.get("form_id"), str),
        "response_id": isinstance(envelope.get("response_id", ""), str),
        "submitted_at": isinstance(submitted_at, Number | None)
        or is_iso_timestamp(submitted_at),
        "respondent_email": isinstance(envelope.get("respondent_email", ""), str),
        "answers": isinstance(answers, list),
        "raw_response": isinstance(envelope.get("raw_response"), dict | None),
    }
    for index, answer in enumerate(answers if checks["answers"] else []):
        checks[f"answers/{index}"] = isinstance(answer, dict)
        for key in (
            ("question_id", "question", "answer") if isinstance(answer, dict) else ()
        ):
            checks[f"answers/{index}/{key}"] = isinstance(answer.get(key), str)
    return [path for path, is_valid in checks.items() if not is_valid]


def extract_answers(envelope: dict) -> list[tuple[str, str]]:
    answers = [
        (answer["question_id"], answer["answer"])
        for answer in envelope.get("answers", [])
    ]
    return answers or extract_body_answers(envelope.get("raw_response") or {})


def read_distinct_deliveries(folder: str) -> list[dict]:
    return list(
        {row["delivery_id"]: row for row in read_rows(folder, "deliveries")}.values()
    )


def current_forms(folder: str) -> dict[str, dict]:
    return {
        entry["form_id"]: {
            "form_name": entry["form_name"],
            "target_table": entry["target_table"],
            "status": "active" if entry["status"] is None else entry["status"],
            "rules": {
                rule["question_id"]: rule
                for rule in entry["field_rules"]
                if rule and None not in (rule["question_id"], rule["field_name"])
            },
            "registered_by": None,
        }
        for entry in sorted(
            read_rows(folder, "form_registry"), key=lambda row: row["entry_no"]
        )
    }


def parse_register_request(body: dict) -> tuple[str, dict] | None:
    """Return the form ID and form from a register request, or None if the request is invalid."""
    url = body.get("form_url")
    description = body.get("description")
    has_phi = body.get("has_phi")
    if isinstance(body.get("raw_response"), dict) and body["raw_response"]:
        answers = [text for _, text in extract_body_answers(body["raw_response"])]
        url, description, has_phi, *_ = [*answers, "", "", ""]
    parsed_url = urlsplit(get_string_or_none(url) or "")
    form_ids = [
        unquote_plus(pair[3:])
        for pair in parsed_url.query.split("&")
        if re.match("id=.", pair)
    ]
    form_ids += re.findall(r"/r/([\w-]+)", parsed_url.path, re.ASCII)
    if has_phi is None or not form_ids:
        return None
    if isinstance(has_phi, str):
        has_phi = has_phi.strip(WHITESPACE).lower() in {"true", "yes", "1"}
    name = (get_string_or_none(description) or "").strip(WHITESPACE)[:50] or form_ids[
        0
    ][:40]
    return form_ids[0], {
        "form_name": name,
        "target_table": "_".join(re.findall("[a-z0-9]+", name.lower()))
        or "unnamed_form",
        "status": "pending_review" if has_phi else "active",
        "rules": {},
    }


def apply_request(forms: dict[str, dict], request: dict) -> None:
    body = parse(request["body"])
    kind = request["request_kind"]
    if not isinstance(body, dict):
        return
    if kind == "register":
        if registration := parse_register_request(body):
            forms.setdefault(
                registration[0],
                registration[1] | {"registered_by": request["request_id"]},
            )
        return
    form = forms.get(get_string_or_none(body.get("form_id")) or None)
    if form is None:
        return
    question_id = get_string_or_none(body.get("question_id"))
    field_name = get_string_or_none(body.get("field_name"))
    is_blocked = any(
        r["contains_phi"] and not r["deid_method"] for r in form["rules"].values()
    )
    if kind == "remove":
        del forms[body["form_id"]]
    elif kind == "activate" and form["status"] != "inactive" and not is_blocked:
        form["status"] = "active"
    elif (
        kind == "edit" and body.get("action") == "upsert" and question_id and field_name
    ):
        form["rules"][question_id] = {
            "field_name": field_name,
            "contains_phi": body.get("contains_phi") is True,
            "deid_method": get_string_or_none(body.get("deid_method")),
        }


def apply_admin_requests(folder: str) -> list[dict]:
    forms = current_forms(folder)
    for request in sorted(
        read_rows(folder, "admin_requests"), key=lambda row: row["request_id"]
    ):
        apply_request(forms, request)
    return [
        {
            "form_id": form_id,
            **{key: form[key] for key in ("form_name", "target_table", "status")},
            "rule_count": len(form["rules"]),
            "phi_rules": sum(
                bool(rule["contains_phi"]) for rule in form["rules"].values()
            ),
            "registered_by": form["registered_by"],
        }
        for form_id, form in forms.items()
    ]


def iter_deliveries_with_forms(
    folder: str,
) -> Iterator[tuple[int, dict | None, dict | None]]:
    """Yield each delivery's ID, its envelope if valid, and its form as of the time it was received."""
    forms = current_forms(folder)
    requests = read_rows(folder, "admin_requests")
    requests.sort(key=lambda row: (row["received_at"], row["request_id"]), reverse=True)
    for delivery in sorted(
        read_distinct_deliveries(folder), key=lambda row: row["received_at"]
    ):
        while requests and requests[-1]["received_at"] < delivery["received_at"]:
            apply_request(forms, requests.pop())
        envelope = parse(delivery["payload"])
        if find_validation_errors(envelope):
            yield delivery["delivery_id"], None, None
        else:
            yield delivery["delivery_id"], envelope, copy.deepcopy(
                forms.get(envelope["form_id"])
            )


def replay_service_history(folder: str) -> Iterator[dict]:
    for delivery_id, envelope, form in iter_deliveries_with_forms(folder):
        row = {
            "delivery_id": delivery_id,
            "form_id": envelope["form_id"] if envelope else "",
        }
        row |= {"status_code": 400, "raw_table": None, "curated_fields": None}
        if envelope and form is None:
            row["status_code"] = 404
        elif envelope and (answers := extract_answers(envelope)):
            row["status_code"] = 200 if form["status"] == "active" else 403
        if row["status_code"] == 200:
            row["raw_table"] = form["target_table"] + "_raw"
            if any(rule["contains_phi"] for rule in form["rules"].values()):
                row["curated_fields"] = sum(
                    question_id in form["rules"] for question_id, _ in answers
                )
        yield row


def submission_errors(folder: str) -> list[dict]:
    timestamps_by_path = defaultdict(list)
    for delivery in read_distinct_deliveries(folder):
        for path in {
            re.sub(r"\d+", "*", path)
            for path in find_validation_errors(parse(delivery["payload"]))
        }:
            timestamps_by_path[path].append(delivery["received_at"])
    return [
        {
            "location": path,
            "deliveries": len(timestamps),
            "first_received": min(timestamps),
            "last_received": max(timestamps),
        }
        for path, timestamps in timestamps_by_path.items()
    ]


def iter_classified_fields(folder: str) -> Iterator[tuple[dict, int, dict, str]]:
    """Yield the raw row, position, rule and value of each stored field that has a rule."""
    forms = current_forms(folder)
    for row in read_rows(folder, "raw_responses"):
        fields, rules = parse(row["fields_json"]), forms.get(row["form_id"], {}).get(
            "rules", {}
        )
        if not isinstance(fields, list) or not all(
            isinstance(field, dict) and isinstance(field.get(key), str)
            for field in fields
            for key in ("field_name", "value")
        ):
            continue
        rule_lookup = rules | {rule["field_name"]: rule for rule in rules.values()}
        for pos, field in enumerate(fields, 1):
            if rule := rule_lookup.get(field["field_name"]):
                yield row, pos, rule, field["value"]


def iter_hashed_fields(folder: str, *field_names: str) -> Iterator[tuple[dict, str]]:
    for row, _, rule, value in iter_classified_fields(folder):
        if (
            rule["contains_phi"]
            and rule["deid_method"] == "hash"
            and rule["field_name"] in field_names
        ):
            yield row, value


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (components.setdefault(n, {n}) for n in (src, dst)), key=len
        )
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return components


def link_subject_groups(folder: str) -> Iterator[dict]:
    id_fields = ("record_number", "contact_email", "contact_phone", "insurance_number")
    edges = [
        (row["row_id"], text)
        for row, text in iter_hashed_fields(folder, *id_fields)
        if len(text) >= 8
    ]
    for node, group in find_connected_components(edges).items():
        if isinstance(node, int):
            type_counts = Counter(map(type, group))
            yield {
                "row_id": node,
                "group_id": min(member for member in group if isinstance(member, int)),
                "group_rows": type_counts[int],
                "group_identifiers": type_counts[str],
            }


REFERENCE_MODELS = {
    "apply_admin_requests": apply_admin_requests,
    "link_subject_groups": link_subject_groups,
    "replay_service_history": replay_service_history,
    "submission_errors": submission_errors,
}
