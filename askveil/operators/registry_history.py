"""Compute form lifecycles from a mixed sequence of register, edit, activate and remove requests.

Each request must see the effects of all earlier ones, but requests are never applied in a loop.
Removals split a form's requests into *lifecycles*. Within a lifecycle, the first registration takes
effect, each upsert changes the PHI and blocking rule counts by at most one, and the first
activation with no blocking rules succeeds. All of these are computed as running aggregates.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    expr,
    format_string,
    ifnull,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from askveil.functions.arrays import Expression, record
from askveil.functions.policies import STANDARD, Policy
from askveil.functions.replies import reply
from askveil.functions.rules import is_phi, is_flag_set, lacks_method
from askveil.operators.admin_requests import (
    EDITABLE_ATTRIBUTES,
    parse_form_requests,
    registrations,
    parse_rule_edits,
    with_proposed_entry,
)
from askveil.operators.admission import with_outcome, form_intake_config
from askveil.operators.registry import (
    ACTIVE,
    INACTIVE,
    get_current_forms,
    explode_rules,
)
from askveil.operators.registry_changes import (
    ALREADY_REGISTERED,
    NO_SUCH_RULE,
    NOT_FOUND,
    RULE_KEY,
    ChangeResult,
    activation_reply,
    build_new_entries,
    apply_rule_edits,
    upserted_rule,
    replace_rules,
)
from askveil.plans.joins import join_lookup
from askveil.plans.ordered import (
    first_of,
    last_of,
    latest_per_key,
    join_as_of,
    sum_of,
    with_preceding_aggregates,
)
from askveil.plans.staging import materialize

REQUEST_KINDS = ("register", "edit", "activate", "remove")

# Status code for a late-arriving request that has been superseded.
HTTP_CONFLICT = 409

_REQUEST_COLUMNS = ["request_id", "received_at", "request_kind", "form_id"]
_LIFECYCLE_KEY = ["form_id", "life"]
_BY_ARRIVAL = ["received_at", "request_id", "pos"]
_BY_REQUEST_ID = ["request_id", "pos"]


def _proposed_entry() -> Column:
    return struct("form_name", "target_table", "status").alias("proposal")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _parse_request_events(requests: DataFrame) -> DataFrame:
    """Parse all four request kinds into events. Malformed requests have an ``error``."""
    proposals = with_proposed_entry(registrations(requests)).select(
        *_REQUEST_COLUMNS, "error", _proposed_entry()
    )
    form_requests = parse_form_requests(requests, "activate", "remove")
    return materialize(
        _union_by_name(proposals, parse_rule_edits(requests), form_requests)
    )


def _with_baseline_events(events: DataFrame, forms: DataFrame) -> DataFrame:
    """Union the valid events with synthetic registrations and upserts that recreate each form.

    The synthetic events have no id or timestamp, so they sort before every request.
    """
    entries = forms.select(
        "form_id", lit("register").alias("request_kind"), _proposed_entry()
    )
    rules = explode_rules(forms).select(
        *RULE_KEY,
        "pos",
        lit("edit").alias("request_kind"),
        struct(*(f"rule.{name}" for name in EDITABLE_ATTRIBUTES)).alias("upsert"),
    )
    return _union_by_name(events.filter("error IS NULL").drop("error"), entries, rules)


def _applied_upsert() -> Column:
    """Return an event's upsert, or null if its form was not registered at the time."""
    return when(isnotnull("entry"), col("upsert"))


def _rule_count_delta(predicate: Expression) -> Column:
    """Return an event's change to the number of its form's rules that match ``predicate``."""
    new_rule = col("upsert")
    old_rule = col("old_rule")
    delta = predicate(new_rule).cast("int") - predicate(old_rule).cast("int")
    return when(isnotnull(_applied_upsert()), delta).otherwise(0)


def _is_blocked() -> Column:
    return zeroifnull("blocking_rules") > 0


def _is_allowed_activation() -> Column:
    is_allowed = (col("entry.status") != INACTIVE) & ~_is_blocked()
    return is_flag_set((col("request_kind") == "activate") & is_allowed)


def _with_prior_state(events: DataFrame, order_by: list[str]) -> DataFrame:
    """Add the state before each event: its lifecycle (``life``), the form's ``entry`` and ``status``,
    the question's ``old_rule``, and the ``blocking_rules`` and ``phi_rules`` counts."""
    removal_count = sum_of(col("request_kind") == "remove")
    events = with_preceding_aggregates(
        events, ["form_id"], order_by, life=removal_count
    ).fillna(0, ["life"])
    events = with_preceding_aggregates(
        events, _LIFECYCLE_KEY, order_by, entry=first_of(col("proposal"))
    )
    question_key = [*_LIFECYCLE_KEY, "question_id"]
    events = with_preceding_aggregates(
        events, question_key, order_by, old_rule=last_of(_applied_upsert())
    )
    blocking_count, phi_count = (
        sum_of(_rule_count_delta(predicate)) for predicate in (lacks_method, is_phi)
    )
    events = with_preceding_aggregates(
        events,
        _LIFECYCLE_KEY,
        order_by,
        blocking_rules=blocking_count,
        phi_rules=phi_count,
    )
    events = with_preceding_aggregates(
        events, _LIFECYCLE_KEY, order_by, activations=sum_of(_is_allowed_activation())
    )
    status = when(col("activations") > 0, ACTIVE).otherwise(col("entry.status"))
    return events.withColumn("status", status)


def _build_reply() -> Column:
    kind = col("request_kind")
    is_unregistered = isnull("entry")
    return (
        when((kind == "register") & is_unregistered, reply(200, "{proposal.status}"))
        .when(kind == "register", reply(200, ALREADY_REGISTERED))
        .when(kind == "activate", activation_reply(col("status"), _is_blocked()))
        .when(is_unregistered, reply(404, NOT_FOUND))
        .when(kind == "remove", reply(200, "removed"))
        .when(isnull("upsert") & isnull("old_rule"), reply(404, NO_SUCH_RULE))
        .otherwise(reply(200, "applied"))
    )


def _state_after() -> Column:
    """Return the form's state after an event. The status is null if the form is unregistered."""
    entry = ifnull("entry", "proposal")
    status = (
        when(col("request_kind") == "remove", None)
        .when(_is_allowed_activation(), ACTIVE)
        .otherwise(ifnull("status", "proposal.status"))
    )
    return record(
        life=col("life"),
        form_name=entry["form_name"],
        target_table=entry["target_table"],
        status=status,
        is_phi_form=zeroifnull("phi_rules") + _rule_count_delta(is_phi) > 0,
    )


def _apply_events(events: DataFrame, order_by: list[str]) -> DataFrame:
    """Return each event with its ``reply`` and the resulting form ``state``."""
    return materialize(
        _with_prior_state(events, order_by).select(
            *_REQUEST_COLUMNS,
            "question_id",
            "pos",
            "life",
            _applied_upsert().alias("upsert"),
            expr("request_kind = 'register' AND entry IS NULL").alias("creates_form"),
            _build_reply().alias("reply"),
            _state_after().alias("state"),
        )
    )


def apply_requests(registry: DataFrame, requests: DataFrame) -> ChangeResult:
    """Apply all register, edit, activate and remove requests in ``request_id`` order.

    The new registry has one entry per form and one rule per question. Each outcome has the
    request's ``status_code``, ``message`` and ``creates_form`` flag.
    """
    forms = get_current_forms(registry).withColumn("field_rules", col("rules"))
    events = _parse_request_events(requests)
    requested_form_ids = events.select("form_id").distinct()
    affected_forms = forms.join(requested_form_ids, "form_id", "left_semi")
    history = _apply_events(
        _with_baseline_events(events, affected_forms), _BY_REQUEST_ID
    )

    # Only the latest lifecycle of a form that is still registered contributes to the new registry.
    final_states = latest_per_key(history, ["form_id"], _BY_REQUEST_ID).select(
        "form_id", "state.*"
    )
    registered_forms = final_states.filter("status IS NOT NULL")
    current_lifecycle_events = join_lookup(
        history, registered_forms, _LIFECYCLE_KEY, "inner", salt="request_id"
    )
    creation_events = current_lifecycle_events.filter("creates_form")
    new_statuses = creation_events.filter("request_id IS NULL").select(
        "form_id", "status"
    )
    entries = materialize(
        _union_by_name(
            forms.join(requested_form_ids, "form_id", "left_anti"),
            forms.drop("status").join(new_statuses, "form_id"),
            build_new_entries(
                creation_events.filter("request_id IS NOT NULL"), registry
            ),
        ).select(*registry.columns)
    )
    edits = current_lifecycle_events.filter(
        "request_id IS NOT NULL AND request_kind = 'edit' AND reply.status_code = 200"
    )
    edited_entries = entries.join(
        edits.select("form_id").distinct(), "form_id", "left_semi"
    )
    rules = apply_rule_edits(
        edited_entries.withColumnRenamed("field_rules", "rules"), edits
    )

    processed = history.filter("request_id IS NOT NULL").select(
        *_REQUEST_COLUMNS, "reply.*", "creates_form"
    )
    rejected = events.filter("error IS NOT NULL").selectExpr(
        *_REQUEST_COLUMNS,
        "400 AS status_code",
        "error AS message",
        "false AS creates_form",
    )
    return ChangeResult(replace_rules(entries, rules), processed.unionByName(rejected))


def reject_superseded_requests(
    pending: DataFrame, requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return a rejection for each pending request that would undo a successful one with a higher id.

    An edit is superseded by a later edit of its question, a removal by a later registration, and
    any request by a later removal or creation of its form.

    Args:
        pending: The requests without an outcome.
        requests: All requests. An edit missing from them is treated as affecting every question.
        outcomes: The outcomes recorded so far.
    """
    min_pending_id = pending.agg(F.min("request_id")).first()[0]
    later_outcomes = outcomes.filter(
        expr("status_code = 200") & (col("request_id") > min_pending_id)
    )
    if later_outcomes.isEmpty():
        return later_outcomes
    kind = col("request_kind")
    question_id = col("question_id")
    question_scope = concat(lit("question "), question_id)
    applied_scope = (
        when(col("creates_form") | (kind == "remove"), "form")
        .when(kind == "edit", ifnull(question_scope, kind))
        .otherwise(kind)
    )
    latest_by_scope = (
        later_outcomes.join(
            parse_rule_edits(requests).select("request_id", "question_id"),
            "request_id",
            "left",
        )
        .groupBy("form_id", applied_scope.alias("matter"))
        .agg(F.max("request_id").alias("later_id"))
    )
    conflicting_scopes = (
        when(kind == "edit", array(lit("form"), kind, question_scope))
        .when(kind == "remove", lit(["form", "register"]))
        .otherwise(lit(["form"]))
    )
    valid_events = _parse_request_events(pending).filter("error IS NULL")
    pending_scopes = valid_events.withColumn("matter", explode(conflicting_scopes))
    return (
        join_lookup(
            pending_scopes,
            latest_by_scope,
            ["form_id", "matter"],
            "inner",
            salt="request_id",
        )
        .filter("later_id > request_id")
        .groupBy(*_REQUEST_COLUMNS)
        .agg(
            lit(HTTP_CONFLICT).alias("status_code"),
            format_string("Overtaken by request %d", F.max("later_id")).alias(
                "message"
            ),
            lit(False).alias("creates_form"),
        )
    )


def evaluate_as_of_arrival(
    submissions: DataFrame,
    registry: DataFrame,
    requests: DataFrame,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Evaluate each submission against the registry after all requests received strictly before it.

    Args:
        submissions: The result of ``parse_submissions``. It is read several times, so materialize it.
        registry: The registry before any of the requests.
        requests: Admin requests, which take effect when they are received.
        policy: The de-identification policy for accepted answers.
    """
    baseline_forms = get_current_forms(registry)
    history = _apply_events(
        _with_baseline_events(_parse_request_events(requests), baseline_forms),
        _BY_ARRIVAL,
    )
    as_of_key = ["form_id", "received_at"]
    states = join_as_of(
        submissions.select(*as_of_key).distinct(),
        history,
        ["form_id"],
        _BY_ARRIVAL,
        "state",
    ).select(*as_of_key, "state.*")

    # Look up rules per question: snapshotting a form's full rule list after every edit would
    # grow quadratically with the number of edits.
    answered_questions = submissions.select(
        *as_of_key, explode("answers.question_id").alias("question_id")
    )
    baseline_rules = explode_rules(baseline_forms).select(
        *RULE_KEY, lit(0).alias("life"), "rule"
    )
    upserts = history.filter("upsert IS NOT NULL")
    versions = join_lookup(
        upserts, baseline_rules, [*RULE_KEY, "life"], "left", salt="request_id"
    )
    versions = versions.withColumn(
        "version", record(life=col("life"), rule=upserted_rule())
    )
    rules = (
        join_as_of(
            answered_questions.distinct(), versions, RULE_KEY, _BY_ARRIVAL, "version"
        )
        .groupBy(*as_of_key, col("version.life").alias("life"))
        .agg(collect_list("version.rule").alias("rules"))
    )
    forms = (
        states.filter("status IS NOT NULL")
        .join(rules, [*as_of_key, "life"], "left")
        .withColumn("rules", ifnull("rules", array()))
        .select(*as_of_key, form_intake_config(policy))
    )
    return with_outcome(
        join_lookup(submissions, forms, as_of_key, "left", salt="origin")
    )
