"""Backfill question ids for legacy raw rows that identify answers only by field name.

A field name is valid only in the registry version that defined it. In a later version it may
resolve to another question's rule and expose a sensitive answer in plaintext.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from askveil.functions.rules import is_sensitive
from askveil.operators.admission import ACCEPTED
from askveil.operators.registry import get_current_forms
from askveil.operators.stored import with_question_ids
from askveil.plans.joins import join_lookup
from askveil.plans.staging import staged
from askveil.sources.batches import collect_folders
from askveil.sources.lake import Lake
from askveil.sources.partitions import retried

_PINNED = "lineage/pinned"
_BEFORE_REGISTRY = 0


@retried
def pin_question_ids(lake: Lake) -> None:
    """Backfill missing question ids in the raw layer, leaving the answers unchanged.

    Each row is resolved against the registry version recorded in its outcome. If several questions
    shared a field name in that version, a sensitive one takes precedence. Rows without such an
    outcome were imported before the lake had a registry, so they use the first version.
    """
    unpinned = lake.raw.while_still(lake.raw.read_located).filter(
        "question_ids IS NULL"
    )
    if folders := collect_folders(unpinned):
        with staged(_get_ingestion_versions(lake, unpinned)) as versions:
            forms = _load_forms_by_version(lake, versions)

            def add_question_ids(df: DataFrame) -> DataFrame:
                versioned = join_lookup(df, versions, ["row_id"], "left", salt=None)
                versioned = versioned.fillna({"_version": _BEFORE_REGISTRY})
                return with_question_ids(
                    versioned, forms, ["form_id", "_version"]
                ).drop("_version")

            lake.raw.rewrite(folders, add_question_ids)
    (lake.root / _PINNED).make_folder()


def is_pinned(lake: Lake) -> bool:
    """Return whether ``pin_question_ids`` has completed. Later rows are ingested with their ids."""
    return (lake.root / _PINNED).exists()


def _get_ingestion_versions(lake: Lake, raw: DataFrame) -> DataFrame:
    outcomes = lake.outcomes.while_still(lake.outcomes.read)
    return (
        outcomes.filter(expr(ACCEPTED) & (col("registry_version") > _BEFORE_REGISTRY))
        .selectExpr("origin AS row_id", "registry_version")
        .join(raw.select("row_id"), "row_id", "left_semi")
        .groupBy("row_id")
        .agg(F.max("registry_version").alias("_version"))
    )


def _load_forms_by_version(lake: Lake, versions: DataFrame) -> DataFrame:
    """Load the forms of each required version. If rules share a name, the last takes precedence."""
    non_sensitive = F.filter("rules", lambda rule: ~is_sensitive(rule))
    sensitive_last = concat(non_sensitive, F.filter("rules", is_sensitive))
    versioned_forms = (
        get_current_forms(lake.published_registry(version)).withColumns(
            {"_version": lit(version), "rules": sensitive_last}
        )
        for (version,) in versions.select("_version").distinct().collect()
    )
    initial_forms = get_current_forms(lake.published_registry(version=1))
    return reduce(
        DataFrame.union,
        versioned_forms,
        initial_forms.withColumn("_version", lit(_BEFORE_REGISTRY)),
    )
