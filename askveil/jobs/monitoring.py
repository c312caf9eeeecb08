"""Scheduled monitoring jobs. Each writes its reports, alerts and skipped records."""

import logging

from pyspark.sql import DataFrame

from askveil.operators import access, classification, drift
from askveil.operators.registry import get_current_forms
from askveil.plans.staging import materialize, scratch_scope, staged
from askveil.sources.lake import Lake

logger = logging.getLogger(__name__)


def check_schemas(
    lake: Lake, snapshots: DataFrame, registry: DataFrame, batch: str
) -> int:
    """Detect schema drift against the registry and return the number of changed forms."""
    live_forms = drift.parse_form_snapshots(snapshots)
    with staged(
        drift.detect_drift(live_forms, get_current_forms(registry))
    ) as drift_df:
        reports = drift.drift_reports(drift_df)
        outputs = {
            "drift_reports": reports,
            "drift_alerts": drift.format_change_alerts(reports),
            "skipped_fetches": drift.skipped_fetches(drift_df),
        }
        lake.append_reports(outputs, batch)
        changed_form_count = (
            reports.filter("has_changes").select("form_id").distinct().count()
        )
    logger.info(
        "schema check %s found changes in %d form(s)", batch, changed_form_count
    )
    return changed_form_count


@scratch_scope()
def track_open_drift(lake: Lake, snapshots: DataFrame, registry: DataFrame) -> None:
    """Refresh the ``open_drift`` report and alert once per snapshot that introduced new drift."""
    drift_df = drift.detect_drift(
        drift.parse_form_snapshots(snapshots), get_current_forms(registry)
    )
    changes = materialize(drift.open_changes(drift_df))
    alerts = lake.report("open_drift_alerts")
    new_alerts = drift.get_new_drift_alerts(changes)
    alerts.settle()
    if alerts.location.visible_names():
        new_alerts = new_alerts.join(alerts.read(), "snapshot_id", "left_anti")
    alerts.append(new_alerts)
    lake.report("open_drift").replace(changes)


def audit_access(
    lake: Lake,
    snapshots: DataFrame,
    batch: str,
    allowed_group: str = access.ALLOWED_GROUP,
    allowed_group_id: str | None = None,
) -> None:
    """Check that only the allowed group and the service hold privileged workspace roles."""
    with staged(access.parse_role_snapshots(snapshots)) as roles:
        reports = access.access_reports(roles, allowed_group, allowed_group_id)
        outputs = {
            "access_reports": reports,
            "access_log": access.format_audit_lines(reports),
            "unaudited_snapshots": access.unaudited_snapshots(roles),
        }
        lake.append_reports(outputs, batch)


def evaluate_phi_model(lake: Lake, registry: DataFrame, batch: str) -> DataFrame:
    """Cross-validate the PHI title model, store its precision and recall, and return the scores."""
    scores = materialize(classification.cross_validate_phi(get_current_forms(registry)))
    lake.report("phi_model_quality").append(
        classification.evaluate_predictions(scores), batch
    )
    return scores


def suggest_classifications(
    lake: Lake, snapshots: DataFrame, registry: DataFrame, batch: str
) -> DataFrame:
    """Store and return a suggested sensitivity for each live question that has no rule."""
    forms = get_current_forms(registry)
    questions = drift.find_unclassified_questions(
        drift.parse_form_snapshots(snapshots), forms
    )
    suggestions = lake.report("sensitivity_suggestions")
    suggestions.append(classification.suggest_sensitivity(questions, forms), batch)
    return suggestions.read_batch(batch)
