"""Ingest responses into the lake from deliveries, notices, backfills and replays.

All sources share one write path. Writes are keyed by batch name and outcomes are committed last,
so rerunning an interrupted batch on the same input completes it without duplicates. Regardless of
source, a response is rejected if its form has been erased or it has expired. Batches run under a
lock, so multiple ingestion jobs can share a lake.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from askveil.jobs.protection import INHERITED_PROTECTION, Protection
from askveil.operators import layers
from askveil.operators.admission import (
    ACCEPTED,
    validate_submissions,
    estimate_form_ids,
    response_alerts,
    reject_expired_or_erased,
)
from askveil.operators.notices import (
    SOURCE_PREFIX,
    explode_notices,
    fetch_announced,
    fetch_missing,
)
from askveil.operators.registry import get_current_forms
from askveil.operators.registry_history import evaluate_as_of_arrival
from askveil.operators.retention import filter_unexpired
from askveil.operators.submissions import deduplicate_deliveries, parse_submissions
from askveil.plans.sizing import cluster_by
from askveil.plans.staging import (
    run_concurrently,
    scratch_scope,
    staged,
    staged_if_large,
)
from askveil.sources.lake import Lake


class _Batch(NamedTuple):
    name: str
    ingested_at: datetime
    registry_version: int
    protection: Protection


@dataclass(frozen=True)
class Intake:
    """Ingestion job for a single lake.

    Attributes:
        lake: The destination lake.
        registry: The registry to validate against. If None, each batch uses the lake's latest
            version as of the batch's first attempt.
        protection: Answer protection settings. Defaults to the lake's most recent settings.
        use_submit_date: Whether passthrough payloads use their body's date instead of arrival time.
    """

    lake: Lake
    registry: DataFrame | None = None
    protection: Protection = INHERITED_PROTECTION
    use_submit_date: bool = False

    def process_deliveries(self, deliveries: DataFrame, batch_name: str) -> None:
        """Ingest posted responses, skipping deliveries seen by an earlier batch."""

        def ingest(batch: _Batch) -> None:
            new_deliveries = self._new_deliveries(deliveries, batch.name)
            self._take(new_deliveries, estimate_form_ids(deliveries), batch)

        self._run(batch_name, ingest)

    def process_files(self, files: DataFrame, batch_name: str) -> None:
        """Ingest payloads from ``read_payload_files``, skipping files already processed."""

        def ingest(batch: _Batch) -> None:
            new_files = files.join(
                self.lake.seen.of_files(files), "origin", "left_anti"
            )
            self._take(new_files, estimate_form_ids(files), batch)

        self._run(batch_name, ingest)

    def process_notices(
        self, notices: DataFrame, source: DataFrame, batch_name: str
    ) -> None:
        """Fetch and ingest the responses referenced by the notices, and alert on failures."""

        def ingest(batch: _Batch) -> None:
            fetched = fetch_announced(explode_notices(notices), source)
            self._take(
                self._unseen(fetched, notices, "notice_id", batch.name), notices, batch
            )

        self._run(batch_name, ingest)
        alerts = response_alerts(self.lake.outcomes.read_batch(batch_name), "origin")
        self.lake.report("response_alerts").append(alerts, batch_name)

    def backfill(self, source: DataFrame, batch_name: str) -> None:
        """Ingest responses from the form service that are missing from the raw layer."""

        def ingest(batch: _Batch) -> None:
            # Deduplicate backfilled rows by outcome, or a retry would skip its own partial writes.
            raw = self.lake.raw.while_still(self.lake.raw.read)
            posted = raw.filter(~col("row_id").startswith(SOURCE_PREFIX))
            missing = fetch_missing(self.lake.without_erased(source), posted)
            unprocessed = self._without(
                missing, col("origin").startswith(SOURCE_PREFIX)
            )
            self._take(unprocessed, source, batch)

        self._run(batch_name, ingest)

    def replay_rejected(self, batch_name: str) -> None:
        """Reprocess rejected responses, skipping those that have since been accepted."""

        def ingest(batch: _Batch) -> None:
            rejected = self.lake.rejected.while_still(self.lake.rejected.read)
            pending = self._without(
                rejected.select(*layers.ARRIVAL_COLUMNS), expr(ACCEPTED)
            )
            self._take(pending, rejected, batch, keep_rejected=False)

        self._run(batch_name, ingest)

    def replay_history(
        self, deliveries: DataFrame, requests: DataFrame, batch_name: str
    ) -> None:
        """Ingest deliveries using the registry as of each arrival, derived from admin requests."""

        def ingest(batch: _Batch) -> None:
            new_deliveries = self._new_deliveries(deliveries, batch.name)
            with staged(
                parse_submissions(new_deliveries, self.use_submit_date)
            ) as submissions:
                registry = self._registry(batch)
                policy = batch.protection.policy
                validated = evaluate_as_of_arrival(
                    submissions, registry, requests, policy
                )
                self._store(validated, submissions, batch)

        self._run(batch_name, ingest)

    def _run(self, batch_name: str, ingest: Callable[[_Batch], None]) -> None:
        """Run a batch under the lake's lock, unless it has already completed."""
        with self.lake.turn(), scratch_scope():
            protection = self.protection.settled_for(self.lake, takes_in=True)
            if batch_info := self.lake.begin_intake(batch_name):
                ingest(_Batch(*batch_info, protection))
                self.lake.finish_intake(batch_name)

    def _registry(self, batch: _Batch) -> DataFrame:
        if self.registry is not None:
            return self.registry
        return self.lake.published_registry(batch.registry_version)

    def _take(
        self,
        arrivals: DataFrame,
        sample: DataFrame,
        batch: _Batch,
        keep_rejected: bool = True,
    ) -> None:
        """Validate and store arrivals. ``sample`` approximates their ``form_id`` distribution."""
        forms = get_current_forms(self._registry(batch))
        with staged_if_large(sample.select("form_id")) as form_ids:
            policy = batch.protection.policy
            validated = validate_submissions(
                arrivals, forms, form_ids, policy, self.use_submit_date
            )
            self._store(validated, form_ids, batch, keep_rejected)

    def _without(self, arrivals: DataFrame, condition: Column) -> DataFrame:
        """Exclude arrivals that have a stored outcome matching ``condition``."""
        processed = self.lake.outcomes.read().filter(condition).select("origin")
        return arrivals.join(processed, "origin", "left_anti")

    def _unseen(
        self,
        arrivals: DataFrame,
        batch_input: DataFrame,
        id_column: str,
        batch_name: str,
    ) -> DataFrame:
        """Return arrivals with no stored outcome, reading only the outcomes the index points to."""
        if not self.lake.outcomes.location.exists():
            return arrivals
        outcomes = self.lake.seen.enter(batch_input, id_column, batch_name)
        # Deliveries are already partitioned by id, so joining on it avoids shuffling payloads.
        join_key = id_column if id_column in outcomes.columns else "origin"
        return arrivals.join(outcomes.select(join_key), join_key, "left_anti")

    def _new_deliveries(self, deliveries: DataFrame, batch_name: str) -> DataFrame:
        return self._unseen(
            deduplicate_deliveries(deliveries), deliveries, "delivery_id", batch_name
        )

    def _store(
        self,
        validated: DataFrame,
        sample: DataFrame,
        batch: _Batch,
        keep_rejected: bool = True,
    ) -> None:
        lake = self.lake
        now = batch.ingested_at
        config = batch.protection
        if lake.erasures.exist():
            validated = reject_expired_or_erased(
                validated, lake.erasures.forms(), lake.erasures.cutoff
            )
        # Parse payloads and shuffle by target table once, then reuse the result for all outputs.
        clustered = cluster_by(
            layers.build_intake_rows(validated),
            "target_table",
            sample.select("form_id"),
        )
        with staged(clustered) as intake:
            curated = layers.curated_rows(
                intake, now, config.policy, config.curate_all, config.salt
            )
            outputs = {"raw": layers.raw_rows(intake, now), "curated": curated}
            if keep_rejected:
                outputs["rejected"] = layers.rejected_rows(intake)
            if config.keys:
                answers = layers.get_answers_to_encrypt(intake, now, config.curate_all)
                with_key_id = answers.withColumn("key_id", lit(config.key_id))
                outputs["encrypted"] = layers.encrypted_rows(with_key_id, config.keys)
            # Retention is per store: a response may be expired in one but retained in another.
            cutoffs = lake.erasures.cutoffs()
            for store in outputs.keys() & cutoffs:
                outputs[store] = filter_unexpired(outputs[store], cutoffs[store])
            writes = [
                partial(lake.stores[store].append, df, batch.name, clustered=True)
                for store, df in outputs.items()
            ]
            writes.append(
                partial(
                    lake.warnings.append, layers.build_warning_rows(intake), batch.name
                )
            )
            version = lit(batch.registry_version if self.registry is None else None)
            outcomes = layers.build_outcome_rows(intake, now).withColumn(
                "registry_version", version
            )
            prepare_outcomes = partial(
                lake.outcomes.prepare_append, outcomes, batch.name
            )
            *_, commit_outcomes = run_concurrently(
                lake.spark, [*writes, prepare_outcomes]
            )
        commit_outcomes()
