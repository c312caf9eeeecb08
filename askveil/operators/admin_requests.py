"""Parse and validate registry change requests from administrators and form owners."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    ifnull,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
    when,
)

from askveil.functions import strict_json as sj
from askveil.functions.arrays import bind
from askveil.functions.text import empty_to_null, null_to_empty, trim_whitespace
from askveil.functions.urls import form_id_in
from askveil.operators.registry import ACTIVE, PENDING_REVIEW
from askveil.operators.submissions import body_answers, parse_passthrough_body
from askveil.plans.staging import evaluate_once

# Error messages returned to requesters.
INVALID_JSON = "Invalid JSON body"
MISSING_FORM_ID = "Missing required field: form_id"
MISSING_URL = "Missing required field: form_url"
MISSING_PHI_FLAG = "Missing required field: has_phi"
NO_ID_IN_URL = "Cannot extract form_id from URL"
INVALID_EDIT = "Unknown action, or missing question_id or field_name"

# String values of the has_phi flag that are parsed as true.
TRUTHY_VALUES = ("true", "yes", "1")

# Length limits for a new form's name, and the table name used if it has no valid characters.
MAX_NAME_LENGTH = 50
MAX_ID_AS_NAME_LENGTH = 40
FALLBACK_TABLE = "unnamed_form"

EDITABLE_ATTRIBUTES = ("field_name", "contains_phi", "deid_method", "field_type")


def _parse_requests(
    requests: DataFrame, kinds: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Filter requests by kind and parse the body's ``keys`` into ``given`` (null if invalid)."""
    filtered = requests.filter(col("request_kind").isin(*kinds))
    return evaluate_once(filtered, given=sj.parse_object(col("body"), keys))


def _is_truthy(text: Column) -> Column:
    return lower(trim_whitespace(text)).isin(*TRUTHY_VALUES)


def registrations(requests: DataFrame) -> DataFrame:
    """Parse register requests into ``form_id``, ``description`` and ``has_phi``, or an ``error``.

    The URL, description and PHI flag come either from named fields or from the first three answers
    to the registration form.
    """
    body, answers = col("given"), col("answers")
    raw_response = body["raw_response"]
    phi_flag = body["has_phi"]
    with_answers = evaluate_once(
        _parse_requests(
            requests,
            ["register"],
            ["form_url", "description", "has_phi", "raw_response"],
        ),
        answers=when(
            sj.is_non_empty_object(raw_response),
            bind(parse_passthrough_body(raw_response), body_answers)["answer"],
        ),
    )

    def get_field_text(index: int, key: str) -> Column:
        named_value = when(isnull(answers), sj.text(body[key]))
        return null_to_empty(named_value.otherwise(get(answers, index)))

    url = get_field_text(0, "form_url")
    is_text_flag = isnotnull(answers) | sj.is_text(phi_flag)
    is_truthy = when(~sj.is_null_or_absent(phi_flag), ~sj.is_false_or_empty(phi_flag))
    parsed = evaluate_once(
        with_answers,
        has_url=url != "",
        form_id=form_id_in(url),
        description=get_field_text(1, "description"),
        has_phi=when(is_text_flag, _is_truthy(get_field_text(2, "has_phi"))).otherwise(
            is_truthy
        ),
    )
    error = (
        when(isnull(body), INVALID_JSON)
        .when(~col("has_url"), MISSING_URL)
        .when(isnull("has_phi"), MISSING_PHI_FLAG)
        .when(isnull("form_id"), NO_ID_IN_URL)
    )
    value_cols = ("form_id", "description", "has_phi")
    return parsed.select(
        "request_id",
        "received_at",
        "request_kind",
        *(when(isnull(error), col(name)).alias(name) for name in value_cols),
        error.alias("error"),
    )


def with_proposed_entry(parsed: DataFrame) -> DataFrame:
    """Add the proposed ``form_name``, ``target_table`` and ``status`` to each registration."""
    short_description = empty_to_null(
        substring(trim_whitespace(col("description")), 1, MAX_NAME_LENGTH)
    )
    name = ifnull(short_description, substring("form_id", 1, MAX_ID_AS_NAME_LENGTH))
    words = regexp_extract_all(lower(name), lit("[a-z0-9]+"), 0)
    return parsed.withColumns(
        {
            "form_name": name,
            "target_table": ifnull(
                empty_to_null(array_join(words, "_")), lit(FALLBACK_TABLE)
            ),
            "status": when(col("has_phi"), PENDING_REVIEW).otherwise(ACTIVE),
        }
    )


def registration_alerts(parsed: DataFrame) -> DataFrame:
    """Build an alert for each failed request in the output of ``registrations``."""
    return parsed.filter("error IS NOT NULL").selectExpr(
        "'registration' AS alert_kind",
        "request_id AS source_id",
        "received_at AS failed_at",
        "400 AS status_code",
        "error",
    )


def _form_id_and_error() -> tuple[Column, Column]:
    """Return a parsed request's form ID and a ``when`` chain of errors that callers can extend."""
    body = col("given")
    form_id = empty_to_null(sj.text(body["form_id"]))
    return form_id, when(isnull(body), INVALID_JSON).when(
        isnull(form_id), MISSING_FORM_ID
    )


def parse_form_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Parse activate, remove or erase requests into a ``form_id`` or an ``error``."""
    form_id, error = _form_id_and_error()
    return _parse_requests(requests, kinds, ["form_id"]).select(
        "request_id",
        "received_at",
        "request_kind",
        form_id.alias("form_id"),
        error.alias("error"),
    )


def parse_rule_edits(requests: DataFrame) -> DataFrame:
    """Parse edit requests into ``form_id``, ``question_id``, ``error`` and ``upsert``.

    ``upsert`` holds the attributes to set. If both ``upsert`` and ``error`` are null, the edit
    deprecates the rule.
    """
    body = col("given")
    action, question_id, field_name = (
        sj.text(body[key]) for key in ("action", "question_id", "field_name")
    )
    is_upsert = (action == "upsert") & (question_id != "") & (field_name != "")
    is_deprecation = (action == "deprecate") & isnotnull(question_id)
    attributes = struct(
        field_name.alias("field_name"),
        sj.is_true(body["contains_phi"]).alias("contains_phi"),
        sj.text(body["deid_method"]).alias("deid_method"),
        sj.text(body["field_type"]).alias("field_type"),
    )
    form_id, error = _form_id_and_error()
    keys = ["form_id", "action", "question_id", *EDITABLE_ATTRIBUTES]
    return _parse_requests(requests, ["edit"], keys).select(
        "request_id",
        "received_at",
        "request_kind",
        form_id.alias("form_id"),
        question_id.alias("question_id"),
        when(is_upsert, attributes).alias("upsert"),
        error.when(is_upsert | is_deprecation, None)
        .otherwise(INVALID_EDIT)
        .alias("error"),
    )
