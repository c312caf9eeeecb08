"""Contain PHI exposures found in the shared layer."""

from pyspark.sql import DataFrame

from askveil.functions.digests import row_digest
from askveil.jobs.dashboards import refresh_dashboards
from askveil.operators import exposure
from askveil.operators.registry import get_current_forms
from askveil.operators.shared_audit import exposed_records
from askveil.plans.joins import join_lookup
from askveil.plans.staging import materialize, scratch_scope
from askveil.sources import schemas
from askveil.sources.batches import collect_folders
from askveil.sources.lake import Lake
from askveil.sources.partitions import retried
from askveil.sources.turns import turn


def contain_exposure(lake: Lake, grants: DataFrame) -> DataFrame:
    """Quarantine curated records that expose protected data, and report whom to notify.

    A record is exposed if it contains an unmasked sensitive answer, an answer without a rule, or
    the respondent's address. It is copied with its findings to the restricted ``withdrawn`` store
    before being removed from the curated layer and dashboards, so an interrupted run loses no data.
    Rebuilding under a fail-closed policy restores the withdrawn responses with protection applied.

    Args:
        lake: The lake to scan for exposed records.
        grants: The result of ``get_current_grants``.

    Returns:
        The ``breach_notifications`` report, covering all withdrawn records that are still retained,
        including those from earlier runs. It contains addresses but no answers.
    """
    report = lake.report("breach_notifications", schemas.BREACH_NOTIFICATIONS)
    with scratch_scope(), turn(lake.withdrawn.location / "_containment"):
        forms = get_current_forms(lake.published_registry())
        _remove_exposed_records(lake, forms)
        refresh_dashboards(lake)
        report.replace(
            exposure.build_exposure_notifications(lake.withdrawn.read(), forms, grants)
        )
    return report.read()


@retried
def _remove_exposed_records(lake: Lake, forms: DataFrame) -> None:
    with lake.at_rest():
        curated = lake.curated.while_still(lake.curated.read_located)
        raw = lake.raw.while_still(lake.raw.read)
        publish = lake.unless_erased_since()
    digest = row_digest(curated.drop("folder").columns)
    exposed = exposed_records(curated.withColumn("digest", digest), raw, forms)
    exposed = materialize(exposure.with_respondent(exposed, raw))
    if not (folders := collect_folders(exposed)):
        return

    def exclude_by_digest(df: DataFrame, excluded: DataFrame) -> DataFrame:
        return join_lookup(
            df, excluded.select("digest"), ["digest"], "left_anti", salt=None
        )

    already_withdrawn = lake.withdrawn.while_still(lake.withdrawn.read)
    to_withdraw = exclude_by_digest(
        lake.without_erased(exposed, "withdrawn"), already_withdrawn
    )
    publish(lake.withdrawn.prepare_append(to_withdraw.drop("folder")))
    lake.curated.rewrite(
        folders,
        lambda df: exclude_by_digest(df.withColumn("digest", digest), exposed).drop(
            "digest"
        ),
    )
