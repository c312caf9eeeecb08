"""Schema drift: how live forms differ from the registry, and from their own earlier versions.

Questions are compared as arrays within each snapshot row, so the registry join shuffles one row
per snapshot rather than one row per question.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    ifnull,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from askveil.functions import strict_json as sj
from askveil.functions.arrays import (
    count_where,
    deduplicate_by_key,
    full_outer_join_by_key,
    with_positions,
    record,
)
from askveil.functions.rules import is_flag_set
from askveil.functions.text import format_template
from askveil.operators.snapshots import (
    FETCH_ORDER,
    deduplicate_snapshots,
    parse_value_list,
    skip_reason,
    text_or_empty,
)
from askveil.plans.joins import join_lookup
from askveil.plans.ordered import (
    last_of,
    latest_per_key,
    sum_of,
    with_preceding_aggregates,
)
from askveil.plans.staging import evaluate_once, materialize

# Alert line templates by change type, in reporting order.
ALERT_LINES = {
    "added": "  + ADDED   question '{question_id}': '{new_value}'",
    "removed": "  - REMOVED question '{question_id}': '{old_value}'",
    "renamed": "  ~ RENAMED question '{question_id}': '{old_value}' -> '{new_value}'",
}

# The ``old_value`` of the single change reported for a deleted form.
FORM_DELETED = "entire form deleted"


def parse_form_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots and parse their ``questions`` in order (null if unreadable)."""
    items = parse_value_list(
        col("questions_json"),
        ["id", "title", "type"],
        lambda item: sj.is_text(item["id"]),
    )

    def parse_question(item: Column, index: Column) -> Column:
        return record(
            pos=index + 1,
            question_id=sj.text(item["id"]),
            title=text_or_empty(item["title"]),
            question_type=text_or_empty(item["type"]),
        )

    parsed = evaluate_once(
        deduplicate_snapshots(snapshots), questions=transform(items, parse_question)
    )
    return parsed.drop("questions_json")


def _distinct_questions() -> Column:
    return with_positions(deduplicate_by_key(col("questions"), "question_id"))


def explode_questions(snapshots: DataFrame) -> DataFrame:
    """Return one row per question. A snapshot without questions keeps one row, with ``pos`` 0."""
    metadata = col("about")
    with_metadata = evaluate_once(
        snapshots, about=sj.parse_object(col("metadata_json"), ["title", "description"])
    )
    return with_metadata.select("*", inline_outer("questions")).select(
        "snapshot_id",
        zeroifnull("pos").alias("pos"),
        "form_id",
        "fetch_status",
        isnotnull("questions").alias("is_readable"),
        text_or_empty(metadata["title"]).alias("form_title"),
        text_or_empty(metadata["description"]).alias("form_description"),
        "question_id",
        "title",
        "question_type",
    )


def _change(question_id: Column, rule: Column, question: Column) -> Column:
    field_name = rule["field_name"]
    title = question["title"]
    change_type = (
        when(isnull(field_name), "added")
        .when(isnull(title), "removed")
        .otherwise("renamed")
    )
    change = record(
        change_type=change_type,
        pos=ifnull(rule["pos"], question["pos"]),
        question_id=question_id,
        field_name=field_name,
        old_value=field_name,
        new_value=title,
        wording_known=is_flag_set(title == rule["question_text"]),
        removal_known=isnull(title) & is_flag_set(rule["deprecated"]),
    )
    return when(~field_name.eqNullSafe(title), change)


def detect_drift(snapshots: DataFrame, forms: DataFrame) -> DataFrame:
    """Add each snapshot's ``form_name`` and ordered ``changes``; null if it cannot be checked."""
    rule_fields = ("question_id", "field_name", "question_text", "deprecated")
    pruned_rules = transform(
        "rules", lambda rule: record(**{name: rule[name] for name in rule_fields})
    )
    lookup = forms.select(
        "form_id", "form_name", with_positions(pruned_rules).alias("_rules")
    )
    deletion = record(
        change_type=lit("removed"),
        pos=lit(0),
        question_id=lit("*"),
        field_name=col("form_name"),
        old_value=lit(FORM_DELETED),
        new_value=lit(None).cast("string"),
        wording_known=lit(False),
        removal_known=lit(False),
    )
    # Sort by change type (added, removed, renamed), then by position in the source list.
    differences = sort_array(
        full_outer_join_by_key(
            col("_rules"), _distinct_questions(), "question_id", _change
        )
    )
    is_deleted = (col("fetch_status") == 404) & isnotnull("_rules")
    joined = join_lookup(snapshots, lookup, ["form_id"], "left", salt="snapshot_id")
    changes = when(is_deleted, array(deletion)).otherwise(differences)
    return evaluate_once(joined, changes=changes).drop(
        "_rules", "questions", "metadata_json"
    )


def drift_reports(drift_results: DataFrame) -> DataFrame:
    """Return one report per checked snapshot, with its changes and counts by change type."""
    changes = col("changes")

    def count_changes(change_type: str) -> Column:
        return count_where(
            changes, lambda change: change["change_type"] == change_type
        ).alias(change_type)

    return drift_results.filter("changes IS NOT NULL").select(
        "snapshot_id",
        "form_id",
        "form_name",
        col("fetched_at").alias("checked_at"),
        *(count_changes(change_type) for change_type in ALERT_LINES),
        (array_size(changes) > 0).alias("has_changes"),
        changes,
    )


def skipped_fetches(drift_results: DataFrame) -> DataFrame:
    """Return the snapshots that produced no report, with the skip reason."""
    reason = when(isnull("form_name"), "not_registered").otherwise(skip_reason())
    return drift_results.filter("changes IS NULL").select(
        "snapshot_id", "form_id", "fetched_at", "fetch_status", reason.alias("reason")
    )


def explode_changes(reports: DataFrame) -> DataFrame:
    """Return one row per change in the reports."""
    return reports.select("snapshot_id", "form_id", inline("changes")).drop("pos")


def format_change_alerts(reports: DataFrame) -> DataFrame:
    """Format a summary, one line per change, for each report that has changes."""

    def format_line(change: Column) -> Column:
        values = {
            name: change[name] for name in ("question_id", "old_value", "new_value")
        }
        change_type = change["change_type"]
        return coalesce(
            *(
                when(change_type == name, format_template(template, **values))
                for name, template in ALERT_LINES.items()
            )
        )

    return reports.filter("has_changes").select(
        "snapshot_id",
        "form_id",
        "form_name",
        "checked_at",
        array_size("changes").alias("change_count"),
        array_join(transform("changes", format_line), "\n").alias("summary"),
    )


def open_changes(drift_results: DataFrame) -> DataFrame:
    """Return the changes in each form's latest check that the registry does not yet reflect.

    Titles that match the rule's ``question_text`` and removals of deprecated questions are
    ignored. ``checks`` counts the consecutive checks that reported a change, and ``open_since``
    is the fetch time of the first of them. Failed fetches do not count as checks.
    """
    unresolved = F.filter(
        "changes", lambda change: ~change["wording_known"] & ~change["removal_known"]
    )
    change_keys = transform(
        "changes", lambda c: struct(c["question_id"], c["change_type"])
    )
    checks = (
        drift_results.filter("changes IS NOT NULL")
        .select("form_id", "form_name", *FETCH_ORDER, unresolved.alias("changes"))
        .withColumn(
            "keys",
            change_keys.cast("array<struct<question_id: string, change_type: string>>"),
        )
    )
    check_history = with_preceding_aggregates(
        checks,
        ["form_id"],
        FETCH_ORDER,
        earlier=sum_of(lit(1)),
        before=last_of(col("keys")),
    )
    check_history = materialize(check_history.fillna({"earlier": 0}))

    # A streak starts when a check reports a change that the previous check did not.
    new_keys = array_except("keys", ifnull("before", array()))
    streak_starts = (
        check_history.select("form_id", "fetched_at", "earlier", inline(new_keys))
        .groupBy("form_id", "question_id", "change_type")
        .agg(
            F.max("fetched_at").alias("open_since"),
            F.max("earlier").alias("before_series"),
        )
    )
    return (
        latest_per_key(check_history.drop("keys", "before"), ["form_id"], FETCH_ORDER)
        .select("form_id", "form_name", *FETCH_ORDER, "earlier", inline("changes"))
        .join(streak_starts, ["form_id", "question_id", "change_type"])
        .withColumn("checks", col("earlier") - col("before_series") + 1)
        .drop("earlier", "before_series", "wording_known", "removal_known")
    )


def get_new_drift_alerts(changes: DataFrame) -> DataFrame:
    """Return a formatted alert for each form whose latest check added to its ``open_changes``."""
    change = struct("change_type", "pos", "question_id", "old_value", "new_value")
    reports = (
        changes.filter("checks = 1")
        .groupBy(
            "snapshot_id", "form_id", "form_name", col("fetched_at").alias("checked_at")
        )
        .agg(sort_array(collect_list(change)).alias("changes"))
    )
    return format_change_alerts(reports.withColumn("has_changes", lit(True)))


def diff_consecutive_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the questions that differ between consecutive readable snapshots of each form."""

    def diff_question(question_id: Column, old: Column, new: Column) -> Column:
        change_type = (
            when(isnull(old), "added")
            .when(isnull(new), "removed")
            .when(old["question_type"] != new["question_type"], "retyped")
            .when(old["title"] != new["title"], "retitled")
        )
        details = record(
            question_id=question_id,
            change_type=change_type,
            old_title=old["title"],
            new_title=new["title"],
            old_type=old["question_type"],
            new_type=new["question_type"],
        )
        return when(isnotnull(change_type), details)

    readable = snapshots.filter("questions IS NOT NULL").select(
        "form_id", *FETCH_ORDER, _distinct_questions().alias("questions")
    )
    with_previous = with_preceding_aggregates(
        readable,
        ["form_id"],
        FETCH_ORDER,
        previous=last_of(struct("snapshot_id", "questions")),
    )
    changes = full_outer_join_by_key(
        col("previous.questions"), col("questions"), "question_id", diff_question
    )
    return with_previous.select(
        "snapshot_id",
        "form_id",
        col("previous.snapshot_id").alias("previous_snapshot_id"),
        inline(changes),
    )


def find_unclassified_questions(snapshots: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the questions without a rule in each registered form's latest readable snapshot."""
    readable = snapshots.filter("questions IS NOT NULL").select(
        "form_id", *FETCH_ORDER, "questions"
    )
    known_ids = forms.select("form_id", col("rules.question_id").alias("known_ids"))
    unclassified = F.filter(
        _distinct_questions(),
        lambda item: ~array_contains("known_ids", item["question_id"]),
    )
    return (
        latest_per_key(readable, ["form_id"], FETCH_ORDER)
        .join(known_ids, "form_id")
        .select("form_id", inline(unclassified))
        .select("form_id", "question_id", "title")
    )


def new_names(changes: DataFrame) -> DataFrame:
    """Return ``old_name`` and ``new_name`` for fields whose question has a new, non-empty title."""
    renamed = changes.filter("change_type = 'renamed' AND new_value <> ''")
    return renamed.selectExpr(
        "form_id", "question_id", "field_name AS old_name", "new_value AS new_name"
    )
