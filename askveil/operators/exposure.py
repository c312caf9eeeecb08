"""Notifications for respondents whose answers were shared without protection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    ifnull,
    posexplode,
    sha2,
    sort_array,
    to_json,
    when,
)

from askveil.functions.text import ascii_lower, trim_whitespace
from askveil.plans.joins import join_lookup
from askveil.plans.sizing import repartition_per_core
from askveil.plans.staging import materialize


def with_respondent(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``respondent``: the raw row's email, falling back to the record's own; empty if none."""
    raw_emails = raw.selectExpr(
        "form_id", "string(row_id) AS row_id", "respondent_email AS _address"
    )
    email = ascii_lower(trim_whitespace(ifnull("_address", "respondent_email")))
    joined = join_lookup(records, raw_emails, ["form_id", "row_id"], "left", salt=None)
    respondent = when(email.contains("@"), email).otherwise("")
    return joined.withColumn("respondent", respondent).drop("_address")


def build_exposure_notifications(
    withdrawn: DataFrame, forms: DataFrame, grants: DataFrame
) -> DataFrame:
    """Aggregate exposure counts, first exposure time and potential readers per ``respondent``.

    Args:
        withdrawn: Rows from a lake's store of withdrawn records.
        forms: The result of ``get_current_forms``.
        grants: The result of ``get_current_grants``. Admins are not counted as readers, since
            they may access the raw layer.
    """
    per_form = materialize(
        withdrawn.groupBy("respondent", "form_id").agg(
            count("*").alias("withdrawn"),
            F.sum("exposed_fields").alias("exposed_fields"),
            count_if(array_contains("findings", "clear_address")).alias(
                "clear_addresses"
            ),
            F.min("ingested_at").alias("first_exposed"),
        )
    )
    totals = per_form.groupBy("respondent").agg(
        F.sum("withdrawn").alias("withdrawn"),
        count("*").alias("forms"),
        *(F.sum(name).alias(name) for name in ("exposed_fields", "clear_addresses")),
        F.min("first_exposed").alias("first_exposed"),
    )
    departments = forms.select("form_id", "department")
    exposures = join_lookup(
        per_form, departments, ["form_id"], "inner", salt="respondent"
    )
    return totals.join(_count_readers(exposures, grants), "respondent", "left").fillna(
        0, ["readers"]
    )


def _count_readers(exposures: DataFrame, grants: DataFrame) -> DataFrame:
    """Count the non-admin principals with a grant for any of each respondent's departments.

    Both sides are first reduced to distinct department sets to avoid joining respondents to
    individual principals. A principal is counted only at the first shared department, so matches
    can be summed directly and no task has to buffer or shuffle pairs of sets.
    """
    department_set = sort_array(collect_set("department"))
    respondents = materialize(
        exposures.groupBy("respondent").agg(department_set.alias("reached"))
    )
    principal_counts = (
        grants.groupBy("principal_id")
        .agg(department_set.alias("granted"), bool_or("is_admin").alias("is_admin"))
        .filter("NOT is_admin")
        .select("granted", posexplode("granted").alias("place", "department"))
        .groupBy("department", F.slice("granted", 1, col("place")).alias("earlier"))
        .count()
    )
    distinct_sets = repartition_per_core(
        respondents.select("reached").distinct(), [_set_hash("reached")]
    )
    hashed_sets = distinct_sets.select("reached", _set_hash("reached"))
    exploded_sets = hashed_sets.select("*", explode("reached").alias("department"))
    reader_counts = (
        join_lookup(
            exploded_sets,
            materialize(principal_counts),
            ["department"],
            "inner",
            salt="reached_id",
        )
        .filter(~arrays_overlap("earlier", "reached"))
        .groupBy("reached_id")
        .agg(F.sum("count").alias("readers"))
    )
    respondent_keys = respondents.select("respondent", _set_hash("reached"))
    joined = join_lookup(
        respondent_keys,
        materialize(reader_counts),
        ["reached_id"],
        "inner",
        salt="respondent",
    )
    return joined.select("respondent", "readers")


def _set_hash(column_name: str) -> Column:
    return sha2(to_json(column_name), 256).alias(f"{column_name}_id")
