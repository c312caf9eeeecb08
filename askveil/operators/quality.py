"""Quality checks for stored layers: completeness, uniqueness, integrity, latency, rule coverage."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)

from askveil.functions import strict_json as sj
from askveil.functions.arrays import bind, count_where, full_outer_join_by_key
from askveil.functions.text import integer, trim_whitespace
from askveil.functions.times import instant, leading_date, utc_day
from askveil.operators.notices import RESPONSE_KEY
from askveil.operators.registry import explode_rules
from askveil.operators.stored import (
    filter_answers_by_rule,
    ruled_fields,
    stored_fields,
    with_form_rules,
)
from askveil.operators.submissions import body_answers, parse_passthrough_body
from askveil.plans.joins import join_lookup
from askveil.plans.percentiles import nearest_rank_percentile
from askveil.plans.sizing import repartition_small_input, drop_exact_duplicates
from askveil.plans.staging import evaluate_once, materialize_if_large

# Responses should be stored within TARGET_DELAY. Users are told to escalate after OVERDUE_DELAY.
TARGET_DELAY = timedelta(minutes=5)
OVERDUE_DELAY = timedelta(minutes=15)


def count_type_mismatches(raw: DataFrame, forms: DataFrame) -> DataFrame:
    """For each integer or date rule, count non-blank stored answers that do not parse as that type."""

    def is_integer_or_date(rule: Column) -> Column:
        return rule["data_type"].isin("integer", "date")

    value = col("value")
    is_mismatch = when(
        col("rule.data_type") == "integer", isnull(integer(value))
    ).otherwise(isnull(leading_date(value)))
    counts = (
        filter_answers_by_rule(
            raw, forms, is_integer_or_date, ["question_id", "data_type"]
        )
        .filter(trim_whitespace(value) != "")
        .groupBy("form_id", "rule.question_id")
        .agg(
            count("*").alias("checked_values"),
            count_if(is_mismatch).alias("mismatches"),
        )
    )
    return (
        explode_rules(forms)
        .filter(is_integer_or_date(col("rule")))
        .select("form_id", "question_id", "rule.field_name", "rule.data_type")
        .join(counts, ["form_id", "question_id"], "left")
        .withColumn("mismatch_share", col("mismatches") / col("checked_values"))
        .fillna(0, ["checked_values", "mismatches"])
    )


def count_quarantined_fields(raw: DataFrame, forms: DataFrame) -> DataFrame:
    """Count answers quarantined because they have no rule, per form and stored field name."""
    quarantined = evaluate_once(
        with_form_rules(raw, forms, keep_unregistered=True),
        held=F.filter(ruled_fields(), lambda field: isnull(field["rule"])),
        is_registered=isnotnull("book"),
    )
    # Explode to one row per response and field name to avoid a distinct count of responses.
    exploded = quarantined.withColumn(
        "field_name", explode(array_distinct("held.name"))
    ).select(
        "form_id",
        "field_name",
        "is_registered",
        instant(col("ingested_at")).alias("ingested"),
        expr("filter(held, field -> field.name = field_name).value").alias("values"),
    )
    return exploded.groupBy("form_id", "field_name", "is_registered").agg(
        F.sum(array_size("values")).alias("held_answers"),
        F.sum(array_size(array_remove("values", ""))).alias("filled_answers"),
        count("*").alias("responses"),
        F.min("ingested").alias("first_ingested"),
        F.max("ingested").alias("last_ingested"),
    )


def _fingerprint(values: Column) -> Column:
    return sha2(to_json(ifnull(values, array())), 256)


def reconcile(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Count missing, extra, duplicated and altered raw responses for each form in the source.

    Answers are hashed and each side is reduced to one row per response before the join,
    regardless of the number of duplicates.
    """
    answers = bind(parse_passthrough_body(col("node")), body_answers)["answer"]
    parsed_source = evaluate_once(
        drop_exact_duplicates(source, *RESPONSE_KEY), node=sj.parse(col("body"))
    )
    expected_digests = parsed_source.select(
        *RESPONSE_KEY, _fingerprint(answers).alias("expected")
    )
    form_ids = materialize_if_large(source.select("form_id").distinct())
    raw_in_scope = join_lookup(
        repartition_small_input(raw, "row_id"),
        form_ids,
        ["form_id"],
        "left_semi",
        salt="row_id",
    )
    stored_values = stored_fields()["value"]
    stored_digests = (
        raw_in_scope.select(*RESPONSE_KEY, _fingerprint(stored_values).alias("digest"))
        .groupBy(*RESPONSE_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("digest").alias("low"),
            F.max("digest").alias("high"),
        )
    )
    discrepancy_checks = {
        "missing": "copies IS NULL",
        "extra": "expected IS NULL",
        "duplicated": "copies > 1",
        "altered": "low <> expected OR high <> expected",
    }
    return (
        expected_digests.join(stored_digests, RESPONSE_KEY, "full")
        .groupBy("form_id")
        .agg(
            count("expected").alias("source_count"),
            zeroifnull(F.sum("copies")).alias("stored_rows"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in discrepancy_checks.items()
            ),
        )
        .withColumn("is_reconciled", greatest(*discrepancy_checks) == 0)
    )


def deduplicate_responses(raw: DataFrame) -> DataFrame:
    """Return the earliest ingested row per response unchanged, breaking ties by lowest ``row_id``."""
    ingested_micros = unix_micros(instant(col("ingested_at")))
    nulls_last_sentinel = lit(2**63 - 1)
    non_key_columns = [name for name in raw.columns if name not in RESPONSE_KEY]
    return (
        evaluate_once(
            raw, _place=struct(ifnull(ingested_micros, nulls_last_sentinel), "row_id")
        )
        .groupBy(*RESPONSE_KEY)
        .agg(min_by(struct(*non_key_columns), "_place").alias("kept"))
        .select(*RESPONSE_KEY, "kept.*")
    )


def compute_ingestion_latency(raw: DataFrame) -> DataFrame:
    """Summarize submission-to-storage latency per target table and ingestion month."""
    group_keys = ["target_table", "month_start"]
    delay = col("delay")
    with_timestamps = evaluate_once(
        raw,
        submitted=instant(col("submitted_at")),
        ingested=instant(col("ingested_at")),
    )
    delays = with_timestamps.select(
        "target_table",
        trunc(utc_day(col("ingested")), "month").alias("month_start"),
        ((unix_micros("ingested") - unix_micros("submitted")) / 1e6).alias("delay"),
    ).filter("delay IS NOT NULL")
    summary = delays.groupBy(*group_keys).agg(
        count("*").alias("responses"),
        count_if(delay < TARGET_DELAY.total_seconds()).alias("within_target"),
        count_if(delay > OVERDUE_DELAY.total_seconds()).alias("overdue"),
        F.max(delay).alias("max_seconds"),
    )
    return summary.join(
        nearest_rank_percentile(delays, group_keys, "delay", 50, "median_seconds"),
        group_keys,
    ).select(
        *group_keys,
        "responses",
        "within_target",
        "overdue",
        "median_seconds",
        "max_seconds",
    )


def diff_curated_layers(
    before: DataFrame, after: DataFrame, form_ids: DataFrame
) -> DataFrame:
    """Compare record counts and fields between two curated layers for each form in ``form_ids``."""

    def select_form_records(layer: DataFrame, fields_alias: str) -> DataFrame:
        records = layer.select("form_id", "row_id", col("fields").alias(fields_alias))
        return join_lookup(records, form_ids, ["form_id"], "left_semi", salt="row_id")

    def classify_change(_: Column, old: Column, new: Column) -> Column:
        return (
            when(isnull(old), "fields_released")
            .when(isnull(new), "fields_withdrawn")
            .when(old["value"] != new["value"], "values_changed")
        )

    def count_changes(change_type: str) -> Column:
        return F.sum(
            count_where(col("changes"), lambda change: change == change_type)
        ).alias(change_type)

    joined = select_form_records(before, "old").join(
        select_form_records(after, "new"), ["form_id", "row_id"], "full"
    )
    changes = full_outer_join_by_key(
        ifnull("old", array()), ifnull("new", array()), "pos", classify_change
    )
    counts = (
        evaluate_once(joined, changes=changes)
        .groupBy("form_id")
        .agg(
            count("old").alias("records_before"),
            count("new").alias("records_after"),
            *(
                count_changes(change_type)
                for change_type in (
                    "fields_released",
                    "fields_withdrawn",
                    "values_changed",
                )
            ),
        )
    )
    return form_ids.join(counts, "form_id", "left").fillna(0)
