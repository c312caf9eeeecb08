"""Parse landed payloads into validated submissions with ordered, plain-text answers.

A payload is a JSON *envelope* in one of two formats. A structured payload lists its ``answers``. A
passthrough payload contains the form service's own ``raw_response``, in which answers are mixed
with metadata.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    ifnull,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    transform_values,
    when,
    zip_with,
)

from askveil.functions import strict_json as sj
from askveil.functions.arrays import bind, record
from askveil.functions.rules import is_flag_set
from askveil.functions.text import format_template, empty_to_null, null_to_empty
from askveil.functions.times import epoch_to_timestamp, instant
from askveil.plans.sizing import drop_exact_duplicates
from askveil.plans.staging import expand_struct_once

VALID = "valid"
INVALID = "invalid"
NOT_JSON = "not_json"

TEXT_KEYS = ("form_id", "response_id", "respondent_email")
ENVELOPE_KEYS = (*TEXT_KEYS, "submitted_at", "answers", "raw_response")
ANSWER_KEYS = ("question_id", "question", "answer")

# Metadata keys in a passthrough body. Keys that start with "@" are also metadata.
METADATA_KEYS = ("responder", "submitDate", "responseId")

# Ids with this prefix are sender-generated placeholders and do not identify a response.
PLACEHOLDER_ID_PREFIX = "raw-"

_STRING_PATTERN = sj.STRING_PATTERN
_FAST_PATH_ANSWER = rf'\{{"question_id": ?{_STRING_PATTERN}, ?"question": ?{_STRING_PATTERN}, ?"answer": ?{_STRING_PATTERN}\}}'
_FAST_PATH_ENTRY = (
    rf"{_STRING_PATTERN}: ?(?:{_STRING_PATTERN}|null|0|[1-9][0-9]{{0,17}}+)"
)
_FAST_PATH_MEMBERS = (
    rf'"(?:response_id|submitted_at|respondent_email)": ?{_STRING_PATTERN}',
    rf'"answers": ?\[(?:{_FAST_PATH_ANSWER}(?:, ?{_FAST_PATH_ANSWER})*+)?+\]',
    rf'"raw_response": ?\{{{_FAST_PATH_ENTRY}(?:, ?{_FAST_PATH_ENTRY})*+\}}',
)
_FAST_PATH_PATTERN = rf'\A\{{"form_id": ?{_STRING_PATTERN}(?:, ?(?:{"|".join(_FAST_PATH_MEMBERS)}))*+\}}\z'
_FAST_PATH_SCHEMA = """
    form_id string, response_id string, respondent_email string, submitted_at string,
    answers array<struct<question_id: string, answer: string>>, raw_response map<string, string>
"""


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries and add the ``origin`` that identifies each in every stored table."""
    deduplicated = drop_exact_duplicates(deliveries, "delivery_id")
    return deduplicated.withColumn("origin", format_template("delivery:{delivery_id}"))


def extract_form_id(payload: Column) -> Column:
    """Extract a payload's form id, even from invalid JSON; return an empty string if absent."""
    parsed = sj.text(sj.parse_object(payload, ["form_id"])["form_id"])
    return coalesce(parsed, regexp_extract(payload, '"form_id":"([^"]*)"', 1), lit(""))


def answer_text(node: Column) -> Column:
    """Convert any JSON value to answer text. Stored answer hashes depend on this exact format."""
    return (
        when(sj.is_text(node), sj.text(node))
        .when(sj.is_null_or_absent(node), "")
        .when(sj.is_boolean(node), when(sj.is_true(node), "True").otherwise("False"))
        .when(sj.is_number(node), sj.get_literal_text(node))
        .otherwise(sj.compact(node))
    )


def parse_passthrough_body(node: Column) -> Column:
    """Parse a passthrough body into an ordered map of strings; return null for a non-object."""
    members = map_from_entries(sj.members(node))
    return transform_values(members, lambda _, value: answer_text(value))


def body_answers(body: Column) -> Column:
    """Extract ``(question_id, answer)`` pairs from a parsed passthrough body, skipping metadata."""

    def to_answer(key: Column, text: Column) -> Column:
        is_metadata = key.isin(*METADATA_KEYS) | key.startswith("@")
        return when(~is_metadata, record(question_id=key, answer=null_to_empty(text)))

    return array_compact(zip_with(map_keys(body), map_values(body), to_answer))


def needs_surrogate(response_id: Column) -> Column:
    """Check whether a response needs a surrogate key because its id is empty or a placeholder."""
    return (response_id == "") | response_id.startswith(PLACEHOLDER_ID_PREFIX)


def _answer_errors(answer: Column, index: Column) -> Column:
    path = format_template("answers/{index}", index=index)
    errors = [
        when(~sj.is_text(answer[k]), concat(path, lit(f"/{k}"))) for k in ANSWER_KEYS
    ]
    return when(isnull(answer), array(path)).otherwise(array(*errors))


def _validation_errors(
    envelope: Column, listed: Column, submitted_at: Column
) -> Column:
    """Return the path of each error, such as ``answers/2/answer``. Values are never included."""

    def has_non_string_value(key: str) -> Column:
        return isnotnull(envelope[key]) & ~sj.is_text(envelope[key])

    time = envelope["submitted_at"]
    body = envelope["raw_response"]
    checks = {
        "form_id": ~sj.is_text(envelope["form_id"]),
        "response_id": has_non_string_value("response_id"),
        "submitted_at": isnull(submitted_at)
        & ~(sj.is_null_or_absent(time) | sj.is_number(time)),
        "respondent_email": has_non_string_value("respondent_email"),
        "answers": isnotnull(envelope["answers"]) & isnull(listed),
        "raw_response": ~(sj.is_null_or_absent(body) | sj.is_object(body)),
    }
    envelope_errors = array(
        *(when(is_invalid, key) for key, is_invalid in checks.items())
    )
    answer_errors = ifnull(flatten(transform(listed, _answer_errors)), array())
    return array_compact(concat(envelope_errors, answer_errors))


def _parse_envelope_generic(payload: Column) -> Column:
    """Parse a JSON object of any layout into its content and ``errors``; otherwise return null."""

    def to_answer(item: Column) -> Column:
        return record(
            question_id=sj.text(item["question_id"]), answer=sj.text(item["answer"])
        )

    def build_result(envelope: Column, listed: Column, submitted_at: Column) -> Column:
        return record(
            errors=_validation_errors(envelope, listed, submitted_at),
            **{key: sj.text(envelope[key]) for key in TEXT_KEYS},
            submitted_at=submitted_at,
            answers=transform(listed, to_answer),
            raw_response=parse_passthrough_body(envelope["raw_response"]),
        )

    def parse_fields(envelope: Column) -> Column:
        time = envelope["submitted_at"]
        epoch_time = when(
            sj.is_number(time), epoch_to_timestamp(sj.get_literal_text(time))
        )
        parsed = record(
            listed=sj.parse_object_array(envelope["answers"], ANSWER_KEYS),
            time=epoch_time.otherwise(bind(sj.text(time), instant)),
        )
        result = bind(
            parsed, lambda row: build_result(envelope, row["listed"], row["time"])
        )
        return when(isnotnull(envelope), result)

    return bind(sj.parse_object(payload, ENVELOPE_KEYS), parse_fields)


def _parse_envelope_fast_path(payload: Column) -> Column:
    """Parse a valid payload in the standard layout; return null for any other payload.

    The result matches ``_parse_envelope_generic``, and nearly all payloads qualify. The regex has
    already validated their types, so a single ``from_json`` pass is enough, which is much cheaper
    than type tagging.
    """

    def parse_fields(envelope: Column) -> Column:
        keys = map_keys(envelope["raw_response"])
        has_unique_keys = array_size(array_distinct(keys)).eqNullSafe(array_size(keys))

        def build_result(submitted_at: Column) -> Column:
            fields = {key: envelope[key] for key in ENVELOPE_KEYS} | {
                "submitted_at": submitted_at
            }
            has_valid_time = isnull(envelope["submitted_at"]) | isnotnull(submitted_at)
            errors = array().cast("array<string>")
            return when(
                has_valid_time & has_unique_keys, record(errors=errors, **fields)
            )

        return bind(instant(envelope["submitted_at"]), build_result)

    return when(
        payload.rlike(_FAST_PATH_PATTERN),
        sj.parse_with_schema(payload, _FAST_PATH_SCHEMA, parse_fields),
    )


def _envelope_to_submission(envelope: Column, use_submit_date: bool) -> Column:
    """Normalize an envelope of either format into the columns that ``parse_submissions`` adds."""
    body = envelope["raw_response"]
    structured_answers = envelope["answers"]
    is_valid = array_size(envelope["errors"]) == 0
    is_passthrough = is_flag_set(size(body) > 0) & ~is_flag_set(
        size(structured_answers) > 0
    )
    response_id = ifnull(
        empty_to_null(envelope["response_id"]), when(is_passthrough, body["responseId"])
    )
    respondent = when(is_passthrough, body["responder"]).otherwise(
        envelope["respondent_email"]
    )
    answers = when(is_passthrough, body_answers(body)).otherwise(structured_answers)
    default_time = col("received_at")
    if use_submit_date:
        default_time = ifnull(instant(body["submitDate"]), default_time)
    non_object_error = when(isnotnull(sj.parse(col("payload"))), array(lit("payload")))
    return record(
        errors=ifnull(envelope["errors"], non_object_error),
        form_id=null_to_empty(when(is_valid, envelope["form_id"])),
        is_passthrough=is_passthrough,
        response_id=null_to_empty(when(is_valid, response_id)),
        respondent_email=null_to_empty(respondent),
        submitted_at=ifnull(
            envelope["submitted_at"], when(is_passthrough, default_time)
        ),
        answers=ifnull(when(is_valid, answers), array()),
    )


@cache
def _parse_payload(use_submit_date: bool) -> Column:
    payload = col("payload")
    envelope = coalesce(
        _parse_envelope_fast_path(payload), _parse_envelope_generic(payload)
    )
    return bind(
        envelope, lambda parsed: _envelope_to_submission(parsed, use_submit_date)
    )


def parse_submissions(
    deliveries: DataFrame, use_submit_date: bool = False
) -> DataFrame:
    """Parse and validate each ``payload``. Bad input is flagged in ``verdict`` and never raises.

    Args:
        deliveries: Rows with ``payload`` and ``received_at``. All columns are kept.
        use_submit_date: Whether a passthrough payload without a timestamp falls back to its
            body's ``submitDate``, when valid, instead of ``received_at``.

    Returns:
        The rows plus ``errors`` (null if the payload is not JSON), ``form_id``, ``is_passthrough``,
        ``response_id``, ``respondent_email``, ``submitted_at``, ``answers`` and ``verdict``. The
        ids and the answers are empty unless the verdict is valid.
    """
    num_errors = array_size("errors")
    verdict = (
        when(num_errors == 0, VALID).when(num_errors > 0, INVALID).otherwise(NOT_JSON)
    )
    return expand_struct_once(deliveries, _parse_payload(use_submit_date)).withColumn(
        "verdict", verdict
    )


def explode_answers(submissions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per answer: ``columns``, a 1-based ``pos``, ``question_id`` and ``answer``."""
    return (
        submissions.select(
            *columns, posexplode_outer("answers").alias("index", "entry")
        )
        .filter("index IS NOT NULL")
        .selectExpr(*columns, "index + 1 AS pos", "entry.question_id", "entry.answer")
    )


def error_summary(submissions: DataFrame) -> DataFrame:
    """Report each error type's count and first and last occurrence, to help fix senders."""
    locations = ifnull("errors", array(lit(NOT_JSON)))
    patterns = transform(locations, lambda path: regexp_replace(path, "/[0-9]+", "/*"))
    return (
        submissions.select(
            "received_at", explode(array_distinct(patterns)).alias("location")
        )
        .groupBy("location")
        .agg(
            count("*").alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
