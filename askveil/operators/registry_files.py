"""Load, validate, merge and export the registry as JSON documents.

Document format: ``{"forms": [{"form_id", "form_name", "target_table", "status", "fields"}]}``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    forall,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from askveil.functions import strict_json as sj
from askveil.functions.arrays import Expression, bind, deduplicate_by_key, record
from askveil.functions.rules import is_phi, is_flag_set
from askveil.functions.text import format_template
from askveil.functions.times import leading_date
from askveil.operators.registry import ACTIVE, valid_field_rules, entry_status, new_rule
from askveil.plans.ordered import latest_per_key, with_row_number
from askveil.plans.sizing import repartition_small_input
from askveil.plans.staging import evaluate_once, materialize

# The values that the document schema allows.
STATUSES = ("active", "pending_review", "inactive")
DEID_METHODS = ("hash", "redact", "generalize")
FIELD_TYPES = ("date", "age")
TABLE_PATTERN = "[a-z_]+"

ENTRY_KEYS = ("form_id", "form_name", "target_table", "status", "fields")
FIELD_KEYS = ("question_id", "field_name", "contains_phi", "deid_method", "field_type")

# Optional keys in hand-written documents. Valid values are kept; invalid ones never reject a file.
ENTRY_METADATA_KEYS = ("department", "owner_email", "created_date")
FLAG_METADATA_KEYS = ("link_records", "need_original", "need_aggregates", "deprecated")
FIELD_METADATA_KEYS = (
    "question_text",
    "data_type",
    "sensitivity",
    "de_identification",
    *FLAG_METADATA_KEYS,
    "deprecated_date",
)
METHOD_KEYS = ("method", "granularity", "replacement")

ENTRIES_PER_DOCUMENT = 1_000


def _is_optional_text(node: Column) -> Column:
    return sj.is_text(node) | sj.is_null_or_absent(node)


def _optional_flag(node: Column) -> Column:
    return when(sj.is_boolean(node), sj.is_true(node))


def _load_field(field: Column) -> Column:
    """Parse a field into a rule, or return null if it is invalid."""
    phi_flag = field["contains_phi"]
    is_valid = (
        sj.is_text(field["question_id"])
        & sj.is_text(field["field_name"])
        & (isnull(phi_flag) | sj.is_boolean(phi_flag))
        & _is_optional_text(field["deid_method"])
        & _is_optional_text(field["field_type"])
    )
    text_keys = (
        "question_id",
        "field_name",
        "field_type",
        "question_text",
        "data_type",
        "sensitivity",
    )

    def build_rule(method: Column) -> Column:
        return new_rule(
            **{key: sj.text(field[key]) for key in text_keys},
            contains_phi=sj.is_true(phi_flag),
            deid_method=ifnull(
                sj.text(field["deid_method"]), sj.text(method["method"])
            ),
            granularity=sj.text(method["granularity"]),
            replacement=sj.text(method["replacement"]),
            **{key: _optional_flag(field[key]) for key in FLAG_METADATA_KEYS},
            deprecated_date=leading_date(sj.text(field["deprecated_date"])),
        )

    return when(
        is_valid, bind(sj.fields(field["de_identification"], METHOD_KEYS), build_rule)
    )


def _load_entry(entry: Column) -> Column:
    """Parse an entry, applying defaults and replacing invalid values with null."""
    return record(
        form_id=sj.text(entry["form_id"]),
        form_name=sj.text(entry["form_name"]),
        target_table=sj.text(entry["target_table"]),
        status=when(isnull(entry["status"]), ACTIVE).otherwise(
            sj.text(entry["status"])
        ),
        department=sj.text(entry["department"]),
        owner_email=sj.text(entry["owner_email"]),
        created_date=leading_date(sj.text(entry["created_date"])),
        field_rules=transform(
            sj.parse_object_array(entry["fields"], FIELD_KEYS + FIELD_METADATA_KEYS),
            _load_field,
        ),
    )


def _is_valid_entry(entry: Column) -> Column:
    not_null_checks = (isnotnull(entry[key]) for key in ENTRY_KEYS if key != "fields")
    return is_flag_set(
        reduce(and_, not_null_checks, forall(entry["field_rules"], isnotnull))
    )


def load_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``entries``, deduplicated by form, or null if any entry is invalid.

    Loading is more lenient than ``find_schema_errors``: unknown keys and values are accepted.
    """
    root = col("_root")
    loaded_entries = col("_loaded")
    parsed_files = evaluate_once(
        repartition_small_input(files, "file_id"),
        _root=sj.parse_object(col("document"), ["forms"]),
    )
    raw_entries = sj.parse_object_array(
        sj.or_empty_list(root["forms"]), ENTRY_KEYS + ENTRY_METADATA_KEYS
    )
    loaded_files = evaluate_once(
        parsed_files, _loaded=when(isnotnull(root), transform(raw_entries, _load_entry))
    )
    entries = when(
        forall(loaded_entries, _is_valid_entry),
        deduplicate_by_key(loaded_entries, "form_id"),
    )
    return evaluate_once(loaded_files, entries=entries).drop(
        "document", "_root", "_loaded"
    )


def explode_entries(loaded_files: DataFrame) -> DataFrame:
    """Explode ``load_files`` output to one row per entry, with its ``file_id`` and ``index``."""
    return loaded_files.select(
        "file_id", posexplode("entries").alias("index", "entry")
    ).select("file_id", "index", "entry.*")


def refused_files(loaded_files: DataFrame) -> DataFrame:
    """Return the files that ``load_files`` rejected as invalid."""
    return loaded_files.filter("entries IS NULL").select("file_id", "uploaded_at")


def merge_entries(
    registry: DataFrame, entries: DataFrame, preserve_metadata: bool = False
) -> DataFrame:
    """Upsert ``explode_entries`` output into the current registry, using each form's latest file.

    An upload replaces a form's whole entry but keeps its position. With ``preserve_metadata``, the
    existing department, owner and creation date are retained unless the upload provides them.

    Returns:
        The registry's columns, plus ``merge_action`` and the ``file_id`` that supplied the form.
    """
    update_columns = (
        "form_name",
        "target_table",
        "status",
        "field_rules",
        *ENTRY_METADATA_KEYS,
    )
    latest_entries = materialize(latest_per_key(entries, ["form_id"], ["file_id"]))
    uploads = with_row_number(latest_entries, ["file_id", "index"], "upload_no").select(
        "form_id", "file_id", "upload_no", struct(*update_columns).alias("upload")
    )
    max_entry_no = registry.agg(zeroifnull(F.max("entry_no"))).scalar()
    action = when(isnull("file_id"), "kept").when(isnull("entry_no"), "inserted")

    def merge_column(name: str) -> Column:
        is_provided = isnotnull(f"upload.{name}" if preserve_metadata else "file_id")
        return when(is_provided, col(f"upload.{name}")).otherwise(col(name))

    return (
        latest_per_key(registry, ["form_id"], ["entry_no"])
        .join(uploads, "form_id", "full")
        .withColumn("merge_action", action.otherwise("updated"))
        .withColumn("entry_no", ifnull("entry_no", max_entry_no + col("upload_no")))
        .withColumns({name: merge_column(name) for name in update_columns})
        .select(*registry.columns, "merge_action", "file_id")
    )


def export_documents(
    registry: DataFrame, entries_per_document: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Export the registry as size-limited documents: rows of ``first_entry`` and ``forms``.

    Every attribute is exported, so re-uploading the documents gives identical de-identification.
    """

    def rule_to_field(rule: Column) -> Column:
        deid_options = record(
            granularity=rule["granularity"], replacement=rule["replacement"]
        )
        derived = {"contains_phi": is_phi(rule), "de_identification": deid_options}
        return record(
            **{
                key: derived.get(key, rule[key])
                for key in FIELD_KEYS + FIELD_METADATA_KEYS
            }
        )

    entry = struct(
        "form_id",
        "form_name",
        "target_table",
        entry_status().alias("status"),
        *ENTRY_METADATA_KEYS,
        transform(valid_field_rules(), rule_to_field).alias("fields"),
    )
    position = col("position")
    return (
        with_row_number(
            registry.select("entry_no", entry.alias("entry")), ["entry_no"], "position"
        )
        .groupBy(
            (position - (position - 1) % entries_per_document).alias("first_entry")
        )
        .agg(
            sort_array(collect_list(struct(position, "entry")))["entry"].alias("forms")
        )
    )


class _KeySpec(NamedTuple):
    """Schema constraints for a single document key."""

    has_type: Expression
    is_required: bool = True
    value_problem: Expression | None = None

    def problem(self, node: Column) -> Column:
        error = when(isnull(node), "missing" if self.is_required else None).when(
            ~self.has_type(node), "wrong_type"
        )
        return (
            error.otherwise(self.value_problem(sj.text(node)))
            if self.value_problem
            else error
        )


def _check_not_empty(text: Column) -> Column:
    return when(text == "", "empty")


def _check_one_of(allowed: Sequence[str]) -> Expression:
    return lambda text: when(~text.isin(*allowed), "not_allowed")


def _check_pattern(pattern: str) -> Expression:
    return lambda text: when(~text.rlike(rf"\A(?:{pattern})\z"), "bad_pattern")


def _object_schema_errors(
    path: Column, members: Column, key_specs: Mapping[str, _KeySpec]
) -> Column:
    """Return ``(path, problem)`` pairs for an object's map of nodes (null for a non-object)."""

    def build_error(key: Column, problem: Column) -> Column:
        return record(
            path=format_template("{path}/{key}", path=path, key=key), problem=problem
        )

    known_key_errors = array(
        *(
            build_error(lit(key), spec.problem(members[key]))
            for key, spec in key_specs.items()
        )
    )
    unknown_key_errors = transform(
        array_except(map_keys(members), lit(list(key_specs))),
        lambda key: build_error(key, lit("unknown_key")),
    )
    type_error = array(record(path=path, problem=lit("wrong_type")))
    return when(isnull(members), type_error).otherwise(
        concat(known_key_errors, unknown_key_errors)
    )


def _as_map(node: Column) -> Column:
    return map_from_entries(sj.members(node))


def find_schema_errors(
    files: DataFrame, table_pattern: str = TABLE_PATTERN
) -> DataFrame:
    """Return one row of ``file_id``, ``path`` and ``problem`` per schema violation."""
    is_duplicate = col("entry_index") > col("first_index")
    root_specs = {"forms": _KeySpec(sj.is_list)}
    entry_specs = {
        "form_id": _KeySpec(
            sj.is_text,
            value_problem=lambda text: _check_not_empty(text).when(
                is_duplicate, "duplicate_id"
            ),
        ),
        "form_name": _KeySpec(sj.is_text, value_problem=_check_not_empty),
        "target_table": _KeySpec(
            sj.is_text, value_problem=_check_pattern(table_pattern)
        ),
        "status": _KeySpec(sj.is_text, value_problem=_check_one_of(STATUSES)),
        "fields": _KeySpec(sj.is_list),
    }
    field_specs = {
        "question_id": _KeySpec(sj.is_text, value_problem=_check_not_empty),
        "field_name": _KeySpec(sj.is_text, value_problem=_check_not_empty),
        "contains_phi": _KeySpec(sj.is_boolean, is_required=False),
        "deid_method": _KeySpec(_is_optional_text, False, _check_one_of(DEID_METHODS)),
        "field_type": _KeySpec(_is_optional_text, False, _check_one_of(FIELD_TYPES)),
    }

    # Explode files into entries and entries into fields in one pass. File and entry errors are
    # attached to the first child row only. Placeholder rows from the outer explode have a null path.
    def keep_on_first_row(index: str, errors: Column | str) -> Column:
        return when(zeroifnull(index) == 0, ifnull(errors, array())).otherwise(array())

    def explode_children(parent: Column, key: str, index: str, name: str) -> Column:
        return posexplode_outer(transform(sj.parse_array(parent[key]), _as_map)).alias(
            index, name
        )

    node = col("node")
    root = col("root")
    entry = col("entry")
    parse_error = array(record(path=lit(""), problem=lit("not_json")))
    parsed_files = evaluate_once(
        repartition_small_input(files, "file_id"), node=sj.parse(col("document"))
    )
    roots = evaluate_once(parsed_files, root=_as_map(node)).withColumn(
        "of_file",
        when(isnull(node), parse_error).otherwise(
            _object_schema_errors(lit(""), root, root_specs)
        ),
    )

    form_window = Window.partitionBy("file_id", entry["form_id"])
    entry_errors = _object_schema_errors(
        format_template("/forms/{entry_index}"), entry, entry_specs
    )
    entries = (
        roots.select(
            "file_id",
            "of_file",
            explode_children(root, "forms", "entry_index", "entry"),
        )
        .withColumn("of_file", keep_on_first_row("entry_index", "of_file"))
        .withColumn("first_index", F.min("entry_index").over(form_window))
        .withColumn("above", concat("of_file", entry_errors))
    )

    field_path = format_template("/forms/{entry_index}/fields/{field_index}")
    field_errors = _object_schema_errors(field_path, col("field"), field_specs)
    return (
        entries.select(
            "file_id",
            "entry_index",
            "above",
            explode_children(entry, "fields", "field_index", "field"),
        )
        .select(
            "file_id",
            inline(concat(keep_on_first_row("field_index", "above"), field_errors)),
        )
        .filter("path IS NOT NULL AND problem IS NOT NULL")
    )
