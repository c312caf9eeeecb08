"""Migrate stored answers when their forms change.

Raw rows store each answer's question id, and rules are looked up by that id alone. A field can
therefore be renamed, even to another field's name, without losing its history or protection.
"""

from pyspark.sql import DataFrame

from askveil.jobs import curation, sharing
from askveil.jobs.lineage import pin_question_ids
from askveil.jobs.protection import INHERITED_PROTECTION, Protection
from askveil.jobs.registry import edit_rules
from askveil.operators import drift
from askveil.operators.registry import get_current_forms
from askveil.plans.staging import materialize, scratch_scope
from askveil.sources.lake import Lake


def migrate_forms(
    lake: Lake,
    requests: DataFrame,
    snapshots: DataFrame,
    batch: str,
    protection: Protection = INHERITED_PROTECTION,
) -> DataFrame:
    """Reclassify and rename fields, and propagate the changes to all of the lake's shared data.

    The changes are published as a single new registry version. The curated layer, encrypted store
    and dashboards are then rebuilt from the raw layer and audited. Ingestion can run concurrently.
    Rerunning a ``batch`` only completes the steps that an interrupted run left unfinished.

    Args:
        lake: The lake to migrate.
        requests: Admin requests. Only edit requests are applied.
        snapshots: Fetched form snapshots. If a question was renamed, its field is renamed after the
            new title, unless that title is empty.
        batch: The name of this migration.
        protection: The salt and encryption keys, if the lake uses any.

    Returns:
        The audit findings.
    """
    name = f"migration-{batch}"
    protection = protection.settled_for(lake, takes_in=True)
    with scratch_scope():
        pin_question_ids(lake)
        if name not in lake.registry.names():
            registry = lake.published_registry()
            drift_results = drift.detect_drift(
                drift.parse_form_snapshots(snapshots), get_current_forms(registry)
            )
            renames = materialize(drift.new_names(drift.open_changes(drift_results)))
            edit_rules(lake, registry, requests, name, renames)
        curation.rebuild_stores(lake, protection, name)
    return sharing.audit_lake(lake, name, protection)
