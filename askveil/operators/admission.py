"""Validate submissions for ingestion and report the outcomes to senders and administrators."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from askveil.functions.policies import STANDARD, Policy
from askveil.functions.replies import reply
from askveil.functions.rules import is_flag_set
from askveil.functions.text import format_template, null_to_empty
from askveil.operators.columns import column_or_null
from askveil.operators.registry import ACTIVE, rulebook, table_name
from askveil.operators.retention import KEPT, with_retention_status
from askveil.operators.submissions import (
    INVALID,
    NOT_JSON,
    VALID,
    explode_answers,
    extract_form_id,
    deduplicate_deliveries,
    parse_submissions,
)
from askveil.plans.joins import join_lookup
from askveil.plans.staging import expand_struct_once

ACCEPTED = "status_code = 200"
REJECTED = "status_code <> 200"

# Status code for responses that must not be stored, even for replay.
HTTP_GONE = 410

# Message templates returned to senders.
NOT_JSON_REPLY = "Invalid JSON in request body"
INVALID_REPLY = "Payload validation failed: {count} error(s)"
UNKNOWN_FORM_REPLY = "Unknown form_id: {form_id}"
NO_ANSWERS_REPLY = "answers array must not be empty"
NOT_ACTIVE_REPLY = "Form '{form_id}' is not active (status: {status})"
ACCEPTED_REPLY = "Response processed successfully"
GONE_REPLY = "Response not stored: {fate}"

# Warning for an answer whose question has no rule.
QUARANTINE_WARNING = (
    "Unregistered field '{question_id}' in form '{form_id}' — included in raw layer, "
    "excluded from curated"
)


def form_intake_config(policy: Policy) -> Column:
    """Return a form's ingestion config as a struct named ``form``."""
    return struct(
        "form_name",
        "target_table",
        "status",
        "is_phi_form",
        rulebook(policy).alias("book"),
    ).alias("form")


def with_outcome(submissions: DataFrame) -> DataFrame:
    """Accept or reject each submission based on its verdict and ``form`` (null if unregistered).

    Adds ``status_code``, ``message``, ``outcome``, ``raw_table`` and ``curated_table``.
    """
    verdict = col("verdict")
    form = col("form")
    error_count = array_size("errors")
    decision = (
        when(verdict == NOT_JSON, reply(400, NOT_JSON_REPLY))
        .when(verdict == INVALID, reply(400, INVALID_REPLY, count=error_count))
        .when(isnull(form["status"]), reply(404, UNKNOWN_FORM_REPLY))
        .when(array_size("answers") == 0, reply(400, NO_ANSWERS_REPLY))
        .when(
            form["status"] != ACTIVE,
            reply(403, NOT_ACTIVE_REPLY, status=form["status"]),
        )
        .otherwise(reply(200, ACCEPTED_REPLY))
    )
    is_accepted = expr(ACCEPTED)
    raw_table, curated_table = (
        table_name(layer, "form.target_table") for layer in ("raw", "curated")
    )
    return expand_struct_once(submissions, decision).withColumns(
        {
            "form": when(verdict == VALID, form),
            "outcome": when(is_accepted, "success").otherwise("error"),
            "raw_table": when(is_accepted, raw_table),
            "curated_table": when(is_accepted & form["is_phi_form"], curated_table),
        }
    )


def with_retention_date(outcomes: DataFrame) -> DataFrame:
    """Add ``dated_at``, the start of an accepted response's retention period.

    Fetched responses use their ``source_time``, regardless of how late the notification arrives.
    """
    source_time = column_or_null(outcomes, "source_time", "timestamp")
    dated_at = coalesce(source_time, "submitted_at", "received_at")
    return outcomes.withColumns({"source_time": source_time, "dated_at": dated_at})


def reject_expired_or_erased(
    outcomes: DataFrame, erasures: DataFrame, get_cutoff: Callable[[str], datetime]
) -> DataFrame:
    """Reject submissions with ``HTTP_GONE`` if retention would purge them from all their stores."""
    raw_cutoff = get_cutoff("raw")
    is_valid = col("verdict") == VALID
    is_replayable = expr(REJECTED) & ~is_flag_set(col("source_time") < lit(raw_cutoff))
    cutoff = (
        when(is_replayable, lit(get_cutoff("rejected")))
        .when(isnotnull("curated_table"), lit(min(raw_cutoff, get_cutoff("curated"))))
        .otherwise(lit(raw_cutoff))
    )
    dated_outcomes = with_retention_date(outcomes).withColumns(
        {
            "claimed_form_id": when(is_valid, col("form_id")).otherwise(
                extract_form_id(col("payload"))
            ),
            "dated_at": when(is_replayable, col("received_at")).otherwise(
                col("dated_at")
            ),
        }
    )
    rejection_cols = {
        "status_code": lit(HTTP_GONE),
        "message": format_template(GONE_REPLY),
        "outcome": lit("error"),
        "raw_table": lit(None),
        "curated_table": lit(None),
    }
    is_retained = col("fate") == KEPT
    updates = {
        name: when(is_retained, col(name)).otherwise(value)
        for name, value in rejection_cols.items()
    }
    return (
        with_retention_status(dated_outcomes, erasures, cutoff)
        .withColumns(updates)
        .select(*outcomes.columns)
    )


def estimate_form_ids(deliveries: DataFrame) -> DataFrame:
    """Extract each payload's ``form_id`` by regex, which is accurate enough to detect key skew."""
    return deliveries.select(
        null_to_empty(regexp_extract("payload", r'"form_id"\s*:\s*"([^"]*)"', 1)).alias(
            "form_id"
        )
    )


def validate_submissions(
    submissions: DataFrame,
    forms: DataFrame,
    form_sample: DataFrame,
    policy: Policy = STANDARD,
    use_submit_date: bool = False,
) -> DataFrame:
    """Parse each payload, look up its form and determine its outcome.

    Args:
        submissions: Rows with ``origin``, ``payload`` and ``received_at``.
        forms: The result of ``get_current_forms``.
        form_sample: Cheap-to-read rows approximating the submissions' ``form_id`` distribution.
        policy: De-identification policy for accepted answers.
        use_submit_date: Passed through to ``parse_submissions``.
    """
    with_form = join_lookup(
        parse_submissions(submissions, use_submit_date),
        forms.select("form_id", form_intake_config(policy)),
        ["form_id"],
        "left",
        salt="origin",
        key_sample=form_sample.select("form_id"),
    )
    return with_outcome(with_form)


def validate_deliveries(deliveries: DataFrame, forms: DataFrame) -> DataFrame:
    """Deduplicate posted deliveries and run ``validate_submissions`` on them."""
    return validate_submissions(
        deduplicate_deliveries(deliveries), forms, estimate_form_ids(deliveries)
    )


def get_quarantine_warnings(outcomes: DataFrame) -> DataFrame:
    """Return a warning for each accepted answer with no matching rule, omitting its value."""
    accepted = outcomes.filter(ACCEPTED).withColumn("known_ids", col("form.book.ids"))
    return (
        explode_answers(accepted, "delivery_id", "form_id", "known_ids")
        .filter("NOT array_contains(known_ids, question_id)")
        .select(
            "delivery_id",
            "pos",
            "form_id",
            "question_id",
            format_template(QUARANTINE_WARNING).alias("warning"),
        )
    )


def response_alerts(
    outcomes: DataFrame, source_id_col: str = "delivery_id"
) -> DataFrame:
    """Build an alert for each rejected response, identified by ``source_id_col``."""
    return outcomes.filter(REJECTED).select(
        lit("response").alias("alert_kind"),
        col(source_id_col).alias("source_id"),
        col("received_at").alias("failed_at"),
        "status_code",
        col("message").alias("error"),
        "form_id",
        "form_name",
        "response_id",
    )
