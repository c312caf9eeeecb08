"""Pivot de-identified records into wide tables with one column per field, without a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    explode_outer,
    ifnull,
    lit,
    map_from_arrays,
    map_keys,
    md5,
    sort_array,
    transform,
    when,
    xxhash64,
)

from askveil.functions.arrays import record
from askveil.functions.digests import row_digest
from askveil.functions.policies import STANDARD, Policy
from askveil.functions.text import integer
from askveil.functions.times import leading_date
from askveil.operators.reporting import first_value
from askveil.operators.retention import retention_time
from askveil.operators.stored import protected_records, with_form_rules
from askveil.plans.sizing import FILE_BYTES, estimate_row_bytes
from askveil.plans.staging import evaluate_once, materialize_if_large

ROW_COLUMNS = ("row_id", "response_id", "submitted_at")
COLUMN_NAME_PATTERN = r"\A[a-z][a-z0-9_]*\z"

_TYPE_PARSERS = {"integer": integer, "date": leading_date}


def column_types(
    forms: DataFrame, form_id: str, policy: Policy = STANDARD
) -> dict[str, str]:
    """Return the ``data_type`` of each field in a form. De-identified fields are strings."""

    def to_column_spec(rule: Column) -> Column:
        data_type = when(policy.method(rule) == "none", rule["data_type"])
        return record(
            name=rule["field_name"], data_type=ifnull(data_type, lit("string"))
        )

    form = (
        forms.filter(col("form_id") == form_id)
        .select(transform("rules", to_column_spec))
        .first()
    )
    return dict(form[0]) if form else {}


def build_form_table(
    raw: DataFrame,
    forms: DataFrame,
    form_id: str,
    policy: Policy = STANDARD,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a table of one form's responses, with a typed, de-identified column per field.

    Args:
        raw: Rows of the raw layer.
        forms: The result of ``get_current_forms``.
        form_id: The form to build the table for.
        policy: The policy used to interpret the form's rules.
        columns: The fields to include and their data types, for a schema that must stay fixed when
            the form changes. By default they are taken from the form's rules.
    """
    form_filter = col("form_id") == form_id
    # Extract the form from a large registry first, so it is broadcast and no response is shuffled.
    form = materialize_if_large(forms.filter(form_filter))
    if columns is None:
        columns = column_types(form, form_id, policy)
    raw_with_rules = with_form_rules(
        raw.filter(form_filter), form, policy, keep_unregistered=True
    )
    records = protected_records(raw_with_rules, policy)

    def build_column(name: str, data_type: str) -> Column:
        parse = _TYPE_PARSERS.get(data_type, lambda text: text)
        return parse(first_value(name)).alias(
            f"{name}_answer" if name in ROW_COLUMNS else name
        )

    return records.select(
        *ROW_COLUMNS, *(build_column(*spec) for spec in columns.items())
    )


def table_cells(records: DataFrame) -> DataFrame:
    """Split each record's fields into ``cells``, which become columns, and ``_other_fields``.

    Row identifier columns are prefixed with an underscore, so they cannot collide with a field.
    """
    fields = col("fields")

    def is_valid_name(name: Column) -> Column:
        return name.rlike(COLUMN_NAME_PATTERN)

    records_with_names = evaluate_once(
        records, names=F.filter(array_distinct(fields["field_name"]), is_valid_name)
    )
    id_columns = ("target_table", "form_id", *ROW_COLUMNS, "ingested_at")
    return records_with_names.select(
        *(col(name).alias(f"_{name}") for name in id_columns),
        retention_time(records).alias("_dated_at"),
        F.filter(fields, lambda field: ~is_valid_name(field["field_name"])).alias(
            "_other_fields"
        ),
        map_from_arrays("names", transform("names", first_value)).alias("cells"),
    )


def table_layouts(cells: DataFrame) -> DataFrame:
    """Return each target table's sorted ``columns`` and a ``layout`` hash of that list."""
    names = cells.select(
        "_target_table", explode_outer(map_keys("cells")).alias("name")
    )
    return (
        names.distinct()
        .groupBy("_target_table")
        .agg(sort_array(collect_list("name")).alias("columns"))
        .withColumn("layout", md5(array_join("columns", ",")))
    )


def table_digests(cells: DataFrame) -> DataFrame:
    """Compute each target table's change-detection ``digest`` and estimated number of ``files``."""
    row_hash = xxhash64(row_digest(cells.columns)).cast("decimal(38, 0)")
    return cells.groupBy("_target_table").agg(
        F.sum(row_hash).cast("string").alias("digest"),
        ceil(F.sum(estimate_row_bytes(cells)) / FILE_BYTES).cast("int").alias("files"),
    )
