"""Dashboard metrics.

Functions that take ``records`` work on de-identified records, whether they are read from the
curated layer or come directly from ``protected_responses``. Those that take ``answers`` work on
one row per field, with ``form_id``, ``field_name`` and ``protected_value``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    avg,
    col,
    count,
    count_if,
    exists,
    explode,
    from_json,
    get,
    ifnull,
    inline,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    trunc,
    when,
    zeroifnull,
)

from askveil.functions import strict_json as sj
from askveil.functions.arrays import first_where, record
from askveil.functions.policies import STANDARD, Policy
from askveil.functions.text import integer, null_to_empty
from askveil.functions.times import instant, utc_day
from askveil.plans.joins import join_lookup
from askveil.plans.staging import evaluate_once, materialize_if_large

FIELD_KEY = ["form_id", "field_name"]

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_PADDED_STRING_PATTERN = (
    f"{_WHITESPACE_PATTERN}{sj.STRING_PATTERN}{_WHITESPACE_PATTERN}"
)
_STRING_ARRAY_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_PADDED_STRING_PATTERN}(?:,{_PADDED_STRING_PATTERN})*+\]{_WHITESPACE_PATTERN}\z"


def first_value(field_name: Column | str) -> Column:
    """Return the value of a record's first field with this name, or null."""
    index = array_position("fields.field_name", field_name) - 1
    return get("fields", index.cast("int"))["value"]


def daily_counts(raw: DataFrame) -> DataFrame:
    """Return the response count and latest ingestion time per form and UTC submission date."""
    return (
        raw.groupBy(
            "form_id", utc_day(instant(col("submitted_at"))).alias("submitted_date")
        )
        .agg(
            count("*").alias("responses"),
            F.max(instant(col("ingested_at"))).alias("last_ingested"),
        )
        .filter("submitted_date IS NOT NULL")
    )


def count_responses_by_period(raw: DataFrame) -> DataFrame:
    """Count each form's responses by day, week (starting Monday) and month."""
    return _aggregate_by_period(daily_counts(raw), {})


def response_totals(records: DataFrame) -> DataFrame:
    """Count each form's curated records by day, week and month, and in total (grain ``all``)."""
    by_day = records.groupBy(
        "form_id", utc_day(col("submitted_at")).alias("submitted_date")
    )
    counts = by_day.agg(count("*").alias("responses"))
    totals = _aggregate_by_period(counts, {"all": lit(None).cast("date")})
    return totals.filter("grain = 'all' OR period_start IS NOT NULL")


def _aggregate_by_period(
    daily_totals: DataFrame, extra_grains: Mapping[str, Column]
) -> DataFrame:
    day = col("submitted_date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    period_starts |= extra_grains
    periods = (
        record(grain=lit(grain), period_start=start)
        for grain, start in period_starts.items()
    )
    return (
        daily_totals.select("form_id", "responses", inline(array(*periods)))
        .groupBy("form_id", "grain", "period_start")
        .agg(F.sum("responses").alias("responses"))
    )


def _with_field_total(counts: DataFrame, totals: DataFrame, salt: str) -> DataFrame:
    # A window partitioned by field would sort all answers to a skewed free-text field in one task.
    return join_lookup(counts, totals, FIELD_KEY, "inner", salt=salt)


def answer_shares(answers: DataFrame) -> DataFrame:
    """Compute each distinct answer's count and its share of the field's answers."""
    unit_counts = answers.selectExpr(
        *FIELD_KEY, "protected_value AS answer", "1 AS answer_count"
    )
    return answer_shares_from_counts(unit_counts)


def answer_shares_from_counts(partial_counts: DataFrame) -> DataFrame:
    """Compute ``answer_shares`` from pre-aggregated rows of ``answer`` and ``answer_count``."""
    by_answer = partial_counts.groupBy(*FIELD_KEY, "answer")
    counts = materialize_if_large(
        by_answer.agg(F.sum("answer_count").alias("answer_count"))
    )
    totals = counts.groupBy(*FIELD_KEY).agg(F.sum("answer_count").alias("total"))
    return _with_field_total(counts, totals, "answer").selectExpr(
        *counts.columns, "answer_count / total AS answer_share"
    )


def _format_year_month(day: Column) -> Column:
    return regexp_replace(day.cast("string"), r"-[0-9]{2}\z", "")


def monthly_answer_counts(records: DataFrame) -> DataFrame:
    """Compute the ``answer_count`` per field, answer and UTC submission ``month``."""
    month = _format_year_month(utc_day(col("submitted_at"))).alias("month")
    return (
        records.select("form_id", month, inline("fields"))
        .groupBy(*FIELD_KEY, "month", col("value").alias("answer"))
        .agg(count("*").alias("answer_count"))
    )


def field_figures(answer_counts: DataFrame, response_counts: DataFrame) -> DataFrame:
    """Compute each field's answer counts, mode and mean rating, per month and for period ``all``.

    Empty values do not count as answers. Ties for the mode go to the answer that sorts first.

    Args:
        answer_counts: The result of ``monthly_answer_counts``.
        response_counts: The result of ``response_totals``.
    """
    answer = col("answer")
    frequency = col("times")
    non_empty_count = when(answer != "", frequency)
    rating = integer(answer).cast("decimal(18, 0)")
    rating_count = when(isnotnull(rating), frequency)
    metrics = (
        answer_counts.withColumn(
            "period", explode(array_compact(array(lit("all"), "month")))
        )
        .groupBy(*FIELD_KEY, "period", "answer")
        .agg(F.sum("answer_count").alias("times"))
        .groupBy("form_id", "period", "field_name")
        .agg(
            zeroifnull(F.sum(non_empty_count)).alias("answers"),
            count(non_empty_count).alias("distinct_answers"),
            min_by(answer, when(answer != "", struct(-frequency, answer))).alias(
                "top_answer"
            ),
            zeroifnull(F.max(non_empty_count)).alias("top_count"),
            zeroifnull(F.sum(rating_count)).alias("ratings"),
            (F.sum(rating * frequency).cast("double") / F.sum(rating_count)).alias(
                "mean_rating"
            ),
        )
    )
    period = ifnull(_format_year_month(col("period_start")), "grain").alias("period")
    totals = response_counts.filter("grain IN ('all', 'month')").select(
        "form_id", period, "responses"
    )
    join_keys = ["form_id", "period"]
    joined = join_lookup(
        materialize_if_large(metrics), totals, join_keys, "inner", salt="field_name"
    )
    return joined.select(*metrics.columns[:3], "responses", *metrics.columns[3:])


def export_rows(records: DataFrame) -> DataFrame:
    """Flatten records to one row per answer for export, excluding the respondent."""
    return (
        records.withColumn("submitted_date", utc_day(col("submitted_at")))
        .select("row_id", "form_id", "submitted_date", inline("fields"))
        .selectExpr(
            "row_id",
            "pos",
            "form_id",
            "submitted_date",
            "field_name",
            "value AS field_value",
        )
    )


def option_shares(answers: DataFrame) -> DataFrame:
    """Compute the selection count, share and mean position of each option in list answers."""
    value = col("protected_value")
    options = col("options")
    list_answers = evaluate_once(
        answers.filter(value.rlike(_STRING_ARRAY_PATTERN)).select(*FIELD_KEY, value),
        options=from_json(value, "array<string>"),
    )
    position = array_position(options, col("option_text"))
    option_stats = materialize_if_large(
        list_answers.select(
            *FIELD_KEY, options, explode(array_distinct(options)).alias("option_text")
        )
        .groupBy(*FIELD_KEY, "option_text")
        .agg(
            count("*").alias("times_chosen"),
            avg(position).alias("mean_position"),
            count_if(position == 1).alias("times_first"),
        )
    )
    # Every list has exactly one first option, so summing times_first counts the lists.
    totals = option_stats.groupBy(*FIELD_KEY).agg(F.sum("times_first").alias("lists"))
    return _with_field_total(option_stats, totals, "option_text").selectExpr(
        *FIELD_KEY,
        "option_text",
        "times_chosen",
        "times_chosen / lists AS chosen_share",
        "mean_position",
    )


def matches_answers(answer_filters: Mapping[str, Sequence[str]]) -> Column:
    """Check whether a record has one of the listed answers for every field in ``answer_filters``."""

    def has_answer(name: str, values: Sequence[str]) -> Column:
        return exists(
            "fields", lambda f: (f["field_name"] == name) & f["value"].isin(*values)
        )

    return reduce(
        and_, (has_answer(*item) for item in answer_filters.items()), lit(True)
    )


def matching_responses(
    records: DataFrame,
    start: datetime,
    end: datetime,
    answer_filters: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the records submitted in ``[start, end)`` that satisfy ``matches_answers``."""
    submitted_at = col("submitted_at")
    in_range = (submitted_at >= lit(start)) & (submitted_at < lit(end))
    return records.filter(in_range & matches_answers(answer_filters))


def _aggregate_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    rating = integer(col("rating"))
    return ratings.groupBy(*keys).agg(
        count("*").alias("responses"),
        count(rating).alias("ratings"),
        avg(rating).alias("mean_rating"),
    )


def ratings_by_answer(
    records: DataFrame, rating_field: str, group_field: str
) -> DataFrame:
    """Compute each form's mean rating, grouped by the answer to another question."""
    ratings = evaluate_once(
        records,
        rating=first_value(rating_field),
        split_value=null_to_empty(first_value(group_field)),
    )
    return _aggregate_ratings(
        ratings.filter("rating IS NOT NULL"), "form_id", "split_value"
    )


def ratings_by_age(
    intake: DataFrame, rating_field: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the mean rating per age band for ``build_intake_rows`` rows with a curated table."""

    def deidentify(field: Column) -> Column:
        return policy.protect(field["value"], field["rule"])

    fields = col("fields")
    selected_fields = evaluate_once(
        intake.filter("curated_table IS NOT NULL").select(fields),
        age=first_where(fields, lambda field: field["rule"]["precision"] == "age"),
        score=first_where(
            fields, lambda field: field["rule"]["field_name"] == rating_field
        ),
    )
    ratings = selected_fields.filter("age IS NOT NULL").select(
        deidentify(col("age")).alias("age_band"),
        deidentify(col("score")).alias("rating"),
    )
    return _aggregate_ratings(ratings, "age_band")


def promoter_scores(records: DataFrame, score_field: str) -> DataFrame:
    """Compute the net promoter score per ``department`` and calendar quarter of submission."""
    score = col("score")
    scores = evaluate_once(
        records,
        score=integer(first_value(score_field)),
        quarter_start=trunc(utc_day(col("submitted_at")), "quarter"),
    )
    return (
        scores.filter(score.between(0, 10) & isnotnull("quarter_start"))
        .groupBy(null_to_empty(col("department")).alias("department"), "quarter_start")
        .agg(
            count_if(score >= 9).alias("promoters"),
            count_if(score.between(7, 8)).alias("passives"),
            count_if(score <= 6).alias("detractors"),
        )
        .selectExpr(
            "*",
            "100 * (promoters - detractors) / (promoters + passives + detractors) AS nps",
        )
    )
