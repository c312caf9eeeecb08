"""Registry update jobs. Each change writes its reports first, then publishes a new version.

An interrupted job therefore leaves the registry unchanged, and rerunning it with the same batch
name writes only the missing outputs.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from askveil.operators import registry_changes, registry_files
from askveil.operators.admin_requests import (
    registration_alerts,
    registrations,
    parse_rule_edits,
)
from askveil.operators.registry import get_current_forms
from askveil.operators.registry_history import (
    HTTP_CONFLICT,
    REQUEST_KINDS,
    apply_requests,
    reject_superseded_requests,
)
from askveil.plans.staging import materialize, scratch_scope, staged
from askveil.sources.lake import Lake

_REQUESTS_PREFIX = "admin-requests-"


def _publish_registry(
    lake: Lake, registry: DataFrame, reports: Mapping[str, DataFrame], batch: str
) -> None:
    lake.append_reports(reports, batch)
    lake.registry.replace(registry, batch)


def register_forms(
    lake: Lake, registry: DataFrame, requests: DataFrame, batch: str
) -> DataFrame:
    """Apply registration requests, alert on failures, and return the outcomes."""
    change = registry_changes.register(registry, requests)
    alerts = registration_alerts(registrations(requests))
    reports = {"registrations": change.outcomes, "registration_alerts": alerts}
    _publish_registry(lake, change.registry, reports, batch)
    return lake.report("registrations").read_batch(batch)


def activate_forms(
    lake: Lake, registry: DataFrame, requests: DataFrame, batch: str
) -> DataFrame:
    """Apply activation requests and return their outcomes."""
    change = registry_changes.activate(registry, requests)
    _publish_registry(lake, change.registry, {"activations": change.outcomes}, batch)
    return lake.report("activations").read_batch(batch)


def remove_forms(
    lake: Lake,
    registry: DataFrame,
    requests: DataFrame,
    flows: DataFrame,
    raw: DataFrame,
    batch: str,
) -> DataFrame:
    """Apply removal requests, record the workflows to delete, and return the outcomes."""
    removal = registry_changes.remove(registry, requests, flows, raw)
    reports = {"removals": removal.outcomes, "flows_to_delete": removal.flows_to_delete}
    _publish_registry(lake, removal.registry, reports, batch)
    return lake.report("removals").read_batch(batch)


def purge_registry(
    lake: Lake,
    registry: DataFrame,
    flows: DataFrame,
    raw: DataFrame,
    batch: str,
    *,
    confirmed: bool = False,
) -> DataFrame:
    """Publish an empty registry and return a report of the data remaining in each target table."""
    if not confirmed:
        raise ValueError("purging unregisters every form and must be confirmed")
    removal = registry_changes.purge(registry, flows, raw)
    reports = {"purges": removal.outcomes, "flows_to_delete": removal.flows_to_delete}
    _publish_registry(lake, removal.registry, reports, batch)
    return lake.report("purges").read_batch(batch)


def edit_rules(
    lake: Lake,
    registry: DataFrame,
    requests: DataFrame,
    batch: str,
    renames: DataFrame | None = None,
) -> DataFrame:
    """Apply rule edit requests, record skipped edits, and return all resulting rules.

    Optional ``renames`` from ``drift.new_names`` are applied after the edits, in the same version.
    """
    forms = get_current_forms(registry)
    with staged(
        registry_changes.validate_edits(forms, parse_rule_edits(requests))
    ) as edits:
        rules = materialize(
            registry_changes.apply_rule_edits(forms, edits.filter("error IS NULL"))
        )
        edited_form_rules = rules.join(
            registry_changes.get_edited_form_ids(rules), "form_id", "left_semi"
        )
        reports = {"skipped_edits": edits.filter("error IS NOT NULL")}
        updated_registry = registry_changes.replace_rules(registry, edited_form_rules)
        if renames is not None:
            updated_registry = registry_changes.rename_fields(updated_registry, renames)
            reports["field_renames"] = renames
        _publish_registry(lake, updated_registry, reports, batch)
    return rules


def import_files(lake: Lake, files: DataFrame, batch: str) -> DataFrame:
    """Store and return the entries of valid registry documents, and record rejected files."""
    with staged(registry_files.load_files(files)) as loaded_files:
        reports = {
            "imported_entries": registry_files.explode_entries(loaded_files),
            "refused_files": registry_files.refused_files(loaded_files),
        }
        lake.append_reports(reports, batch)
    return lake.report("imported_entries").read_batch(batch)


def merge_files(
    lake: Lake,
    registry: DataFrame,
    files: DataFrame,
    batch: str,
    keep_notes: bool = False,
) -> DataFrame:
    """Upsert registry documents, and return each form's ``merge_action`` and ``file_id``."""
    entries = import_files(lake, files, batch)
    with staged(
        registry_files.merge_entries(registry, entries, keep_notes)
    ) as merged_df:
        actions = merged_df.select("form_id", "merge_action", "file_id")
        _publish_registry(
            lake, merged_df.select(*registry.columns), {"merges": actions}, batch
        )
    return lake.report("merges").read_batch(batch)


@scratch_scope()
def apply_new_requests(lake: Lake, requests: DataFrame) -> None:
    """Apply pending admin requests of all kinds to the lake's registry, exactly once each.

    Every request without an outcome is processed, even if it arrives after requests with higher
    ids. A late request is rejected if one of those supersedes it, and applied otherwise.
    """
    outcomes = lake.request_outcomes

    def get_next_batch_name() -> str:
        return f"{_REQUESTS_PREFIX}{1 + sum(n.startswith(_REQUESTS_PREFIX) for n in lake.registry.names())}"

    # Outcomes without a matching registry version indicate an interrupted run. Complete it first.
    outcomes.settle()
    if outcomes.has_change(batch := get_next_batch_name()):
        processed_df = outcomes.read_batch(batch).filter(
            col("status_code") != HTTP_CONFLICT
        )
        replay_df = requests.join(processed_df, "request_id", "left_semi")
        lake.registry.replace(
            apply_requests(lake.registry.read(), replay_df).registry, batch
        )

    batch = get_next_batch_name()
    processed_df = outcomes.read()
    change_requests = requests.filter(col("request_kind").isin(*REQUEST_KINDS))
    pending_df = materialize(
        change_requests.join(processed_df, "request_id", "left_anti")
    )
    if not pending_df.isEmpty():
        rejected_df = materialize(
            reject_superseded_requests(pending_df, requests, processed_df)
        )
        change = apply_requests(
            lake.registry.read(), pending_df.join(rejected_df, "request_id", "anti")
        )
        outcomes.append(change.outcomes.unionByName(rejected_df), batch)
        lake.registry.replace(change.registry, batch)
