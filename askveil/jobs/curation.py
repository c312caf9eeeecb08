"""Full and partial rebuilds of shareable data from the raw layer.

If ``raw`` is None, a job reads the lake's raw layer and can run concurrently with ingestion: it
replaces only the data stored when it started. If ``registry`` is None, it uses the latest version.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, lit

from askveil.functions.encryption import KeyRing
from askveil.jobs.dashboards import refresh_dashboards
from askveil.jobs.lineage import pin_question_ids
from askveil.jobs.protection import INHERITED_PROTECTION, Protection
from askveil.operators.layers import encrypted_rows
from askveil.operators.privacy import SAMPLE_SIZE, audit_sample
from askveil.operators.quality import diff_curated_layers
from askveil.operators.registry import get_current_forms
from askveil.operators.stored import filter_answers_by_rule, classified_answers, curate
from askveil.plans.joins import join_lookup
from askveil.plans.staging import (
    materialize,
    materialize_if_large,
    staged,
    staged_if_large,
)
from askveil.sources.batches import StoredTable, cast_to_schema, collect_folders
from askveil.sources.lake import Lake
from askveil.sources.partitions import retried


def _build_curated(
    lake: Lake, raw: DataFrame, forms: DataFrame, protection: Protection
) -> DataFrame:
    config = protection.settled_for(lake)
    return curate(raw, forms, config.policy, config.curate_all, config.salt)


def _ensure_question_ids_pinned(
    lake: Lake, raw: DataFrame | None, registry: DataFrame | None
) -> None:
    """Backfill question ids before applying any registry other than the lake's first version."""
    if raw is None and lake.registry.version() > (1 if registry is None else 0):
        pin_question_ids(lake)


def _resolve_inputs(
    lake: Lake, raw: DataFrame | None, registry: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    raw = lake.raw.while_still(lake.raw.read) if raw is None else raw
    return raw, get_current_forms(
        lake.published_registry() if registry is None else registry
    )


@retried
def _rebuild(
    lake: Lake,
    store: str,
    derive: Callable[[DataFrame, DataFrame], DataFrame],
    raw: DataFrame | None,
    registry: DataFrame | None,
    batch: str | None,
    outline: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    table = lake.stores[store]
    table.settle()
    if batch and table.has_change(batch):
        return
    _ensure_question_ids_pinned(lake, raw, registry)
    with lake.at_rest():
        raw, forms = _resolve_inputs(lake, raw, registry)
        old_folders = table.while_still(table.folders)
        publish = lake.unless_erased_since()
    raw = lake.without_erased(raw, store)
    if outline:
        publish(
            table.prepare_replace(
                derive(raw, forms), old_folders, batch, outline(raw, forms)
            )
        )
        return
    with staged_if_large(derive(raw, forms)) as rebuilt:
        publish(table.prepare_replace(rebuilt, old_folders, batch))


def rebuild_curated(
    lake: Lake,
    raw: DataFrame | None = None,
    registry: DataFrame | None = None,
    protection: Protection = INHERITED_PROTECTION,
    batch: str | None = None,
) -> None:
    """Rebuild the curated layer by applying the rules to the raw rows, then refresh dashboards."""

    def build_records(df: DataFrame, forms: DataFrame) -> DataFrame:
        return _build_curated(lake, df, forms, protection)

    def build_outline(df: DataFrame, forms: DataFrame) -> DataFrame:
        eligible = forms.filter(
            col("is_phi_form") | protection.settled_for(lake).curate_all
        )
        sizes = lake.curated.outline(df, "form_id")
        return join_lookup(
            sizes, eligible.select("form_id"), ["form_id"], "left_semi", salt=None
        )

    _rebuild(lake, "curated", build_records, raw, registry, batch, build_outline)
    refresh_dashboards(lake)


def rebuild_encrypted(
    lake: Lake,
    raw: DataFrame | None,
    registry: DataFrame | None,
    protection: Protection,
    batch: str | None = None,
) -> None:
    """Overwrite the encrypted store with what ingestion would encrypt under the current rules."""
    config = protection.settled_for(lake)

    def build_encrypted_rows(df: DataFrame, forms: DataFrame) -> DataFrame:
        has_encrypt_rule = exists(
            "rules", lambda rule: config.policy.method(rule) == "encrypt"
        )
        eligible = forms.filter(
            has_encrypt_rule & (col("is_phi_form") | config.curate_all)
        )
        answers = classified_answers(df, eligible, config.policy).filter(
            "method = 'encrypt'"
        )
        return encrypted_rows(
            answers.withColumn("key_id", lit(config.key_id)), config.keys
        )

    _rebuild(lake, "encrypted", build_encrypted_rows, raw, registry, batch)


def rebuild_stores(
    lake: Lake, protection: Protection, batch: str | None = None
) -> None:
    """Rebuild the curated layer and, if encryption keys are configured, the encrypted store."""
    config = protection.settled_for(lake, takes_in=True)
    if config.keys:
        rebuild_encrypted(lake, None, None, config, batch)
    rebuild_curated(lake, None, None, config, batch)


@retried
def recurate_forms(
    lake: Lake,
    raw: DataFrame | None,
    registry: DataFrame | None,
    form_ids: DataFrame,
    protection: Protection = INHERITED_PROTECTION,
) -> DataFrame:
    """Rebuild the curated records of the given forms and return a per-form diff.

    Only the folders and dashboards that contain those forms are rewritten. Records of other forms
    in the same folders are copied unchanged.
    """
    form_ids = materialize(form_ids)

    def filter_by_form(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return join_lookup(df, form_ids, ["form_id"], how, salt="row_id")

    _ensure_question_ids_pinned(lake, raw, registry)
    with lake.at_rest():
        (raw, forms), layer = _resolve_inputs(lake, raw, registry), lake.curated
        curated = layer.while_still(layer.read_located)
        publish = lake.unless_erased_since()
    before = filter_by_form(curated)
    forms = materialize_if_large(forms.join(form_ids, "form_id", "left_semi"))
    rebuilt = _build_curated(
        lake, lake.without_erased(raw, "curated"), forms, protection
    )
    with staged(cast_to_schema(rebuilt, layer.schema)) as after:
        changes = materialize(diff_curated_layers(before, after, form_ids))
        folders = collect_folders(before)
        unaffected = filter_by_form(layer.read_folders(folders), "left_anti")
        publish(
            layer.prepare_replace(
                unaffected.unionByName(after, allowMissingColumns=True), folders
            )
        )
    refresh_dashboards(lake)
    return changes


def draw_audit_sample(
    lake: Lake,
    raw: DataFrame,
    registry: DataFrame,
    batch: str,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    protection: Protection = INHERITED_PROTECTION,
) -> DataFrame:
    """Store and return a sample of curated records from each PHI form for manual review.

    Only the sampled records are parsed and de-identified.
    """
    with staged(audit_sample(raw, size, seed)) as sample:
        lake.audit_sample.append(
            _build_curated(lake, sample, get_current_forms(registry), protection), batch
        )
    return lake.audit_sample.read_batch(batch)


def fields_to_encrypt(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the stored answers whose rule requires encryption."""
    return filter_answers_by_rule(
        raw,
        get_current_forms(registry),
        lambda rule: rule["deid_method"] == "encrypt",
        ["deid_method"],
    )


def encrypt_answers(
    store: StoredTable, answers: DataFrame, keys: KeyRing, batch: str | None = None
) -> None:
    """Overwrite ``store`` with each answer's ``value``, encrypted under that row's ``key_id``."""
    store.replace(materialize_if_large(encrypted_rows(answers, keys)), batch)
