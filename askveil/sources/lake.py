"""The response data lake: a restricted zone that holds PHI and a shareable curated zone."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from askveil.operators.layers import TEXT_COLUMNS, serialize_records
from askveil.operators.retention import RetentionPolicy, retention_time, filter_retained
from askveil.plans.staging import run_concurrently
from askveil.sources import schemas
from askveil.sources.batches import StoredTable, VersionedTable, validate_batch_name
from askveil.sources.erasures import Erasures
from askveil.sources.folders import Location, VersionedSetting
from askveil.sources.partitions import WriteConflictError
from askveil.sources.seen import DeduplicationIndex, outcome_period
from askveil.sources.turns import renew_leases, turn

# The kinds of copies that a lake tracks, so that an erasure can propagate to them or list them.
BACKUPS = "backups"
DASHBOARDS = "dashboards"
REPORTS = "reports"


def curated_layer(location: Location) -> StoredTable:
    """Return only the curated layer, for readers without access to the rest of the lake."""
    return StoredTable(location, schemas.CURATED_LAYER, "target_table", retention_time)


class IntakeBatch(NamedTuple):
    """Parameters pinned at the start of an intake batch, so that a retry writes identical rows."""

    name: str
    ingested_at: datetime
    registry_version: int


class Lake:
    """The stored tables of one deployment.

    Args:
        spark: The Spark session.
        root: Root path for all data restricted to administrators.
        curated_root: Root path of the de-identified layer. Defaults to ``<root>/curated``.
            Isolation between the two zones is enforced by storage permissions, not this library.
    """

    def __init__(
        self, spark: SparkSession, root: str, curated_root: str | None = None
    ) -> None:
        self.spark = spark
        self.root = base = Location(spark, root)
        curated_folder = (
            base / "curated" if curated_root is None else Location(spark, curated_root)
        )
        self.raw = StoredTable(
            base / "raw", schemas.RAW_LAYER, "target_table", retention_time
        )
        self.curated = curated_layer(curated_folder)
        self.rejected = StoredTable(
            base / "rejected", schemas.REJECTED, "status_code", retention_time
        )
        self.withdrawn = StoredTable(
            base / "withdrawn", schemas.WITHDRAWN, "target_table", retention_time
        )
        self.encrypted = StoredTable(
            base / "encrypted", schemas.ENCRYPTED_FIELDS, "key_id", retention_time
        )
        self.outcomes = StoredTable(
            base / "outcomes", schemas.OUTCOMES, period=outcome_period
        )
        self.seen = DeduplicationIndex(base / "seen", self.outcomes)
        self.warnings = self.report("quarantine_warnings", schemas.WARNINGS)
        self.audit_sample = self.report("audit_sample", schemas.AUDIT_SAMPLE)
        self.unopened = self.report("unopened_answers")
        self.registry = VersionedTable(base / "registry", schemas.FORM_REGISTRY)
        self.request_outcomes = StoredTable(base / "requests", schemas.REQUEST_OUTCOMES)
        self.erasures = Erasures(base / "erasures")
        self.protection = VersionedSetting(base / "protection")
        self.retention = VersionedSetting(base / "retention")
        self._copies = VersionedSetting(base / "copies")

    @property
    def stores(self) -> dict[str, StoredTable]:
        """The tables that contain answers and are subject to retention and erasure."""
        names = ("raw", "curated", "rejected", "encrypted", "withdrawn")
        return {name: getattr(self, name) for name in names}

    @property
    def settings(self) -> dict[str, VersionedSetting]:
        """The lake's persisted settings, keyed by name."""
        return {"protection": self.protection, "retention": self.retention}

    def retention_policy(self) -> RetentionPolicy:
        """Return the most recently applied retention policy, or the default policy."""
        return RetentionPolicy(**self.retention.read() or {})

    def without_erased(self, rows: DataFrame, store: str = "raw") -> DataFrame:
        """Filter out rows that this lake has erased or expired from the given store."""
        if not self.erasures.exist():
            return rows
        return filter_retained(rows, self.erasures.forms(), self.erasures.cutoff(store))

    def turn(self) -> AbstractContextManager[None]:
        """Return the intake lock, which waits for the running batch and blocks the next one."""
        return turn(self.root / "intake/_turn")

    @contextmanager
    def at_rest(self) -> Iterator[None]:
        """Hold the intake lock and check no batch is partly written, so tables are consistent."""
        with self.turn():
            self._check_none_open()
            yield

    def unless_erased_since(self) -> Callable[[Callable[[], None]], None]:
        """Return a function that commits a staged write only if the erasure log is unchanged."""
        expected_state = self.erasures.state()

        def commit_if_unchanged(commit: Callable[[], None]) -> None:
            with self.turn():
                if self.erasures.state() != expected_state:
                    raise WriteConflictError(
                        "rows that this job read have since been erased or have expired"
                    )
                commit()

        return commit_if_unchanged

    def remember_copy(self, kind: str, location: Location) -> None:
        """Register a folder that this lake's data is copied to."""
        registered = self._copies.read() or {}
        path = location.qualified()
        if path not in registered.get(kind, []):
            self._copies.write(registered | {kind: [*registered.get(kind, []), path]})

    def copies(self, kind: str) -> list[Location]:
        """Return the registered folders of the given kind that still exist."""
        paths = (self._copies.read() or {}).get(kind, [])
        return [copy for path in paths if (copy := Location(self.spark, path)).exists()]

    def published_registry(self, version: int | None = None) -> DataFrame:
        """Read the given registry version, or the latest by default.

        Raises if no registry has been published. Falling back to an empty one would reject every
        response and cause a rebuild to empty the curated layer.
        """
        if not self.registry.version():
            raise FileNotFoundError(
                f"no registry has been published in {self.root.path}"
            )
        return self.registry.read(version=version or None)

    def report(self, name: str, schema: str | None = None) -> StoredTable:
        """Return the report, log or alert table with the given name."""
        return StoredTable(self.root / "reports" / name, schema)

    def append_reports(self, reports: Mapping[str, DataFrame], batch: str) -> None:
        """Append one batch to each of the named reports."""
        writes = (
            partial(self.report(name).append, rows, batch)
            for name, rows in reports.items()
        )
        run_concurrently(self.spark, writes)

    def table(self, name: str) -> DataFrame:
        """Read ``<target table>_raw`` or ``<target table>_curated`` as six string columns."""
        target_table, _, layer = name.rpartition("_")
        if layer == "raw":
            return self.raw.read_part(target_table).select(*TEXT_COLUMNS)
        if layer == "curated":
            return serialize_records(self.curated.read_part(target_table)).select(
                *TEXT_COLUMNS
            )
        raise ValueError(f"table name {name!r} must end in _raw or _curated")

    def begin_intake(self, name: str) -> IntakeBatch | None:
        """Start or resume the named intake batch. Return ``None`` if it has already finished.

        The caller must hold the intake lock (``turn``). No other batch may start while one is open,
        because it could not determine which responses have already been written to the layers.
        """
        validate_batch_name(name)
        if self._journal_entry("finished", name).exists():
            return None
        self._check_none_open(other_than=name)
        entry = self._journal_entry("open", name)
        if not entry.exists():
            staging_file = (self.root / "intake").draft()
            staging_file.write_text(
                json.dumps([datetime.now(UTC).isoformat(), self.registry.version()])
            )
            staging_file.publish_as(entry)
        started_at, registry_version = json.loads(entry.read_text())
        return IntakeBatch(name, datetime.fromisoformat(started_at), registry_version)

    def finish_intake(self, name: str) -> None:
        """Record that all of a batch's outputs have been written."""
        renew_leases()
        self._journal_entry("open", name).publish_as(
            self._journal_entry("finished", name)
        )

    def _check_none_open(self, other_than: str | None = None) -> None:
        for entry in (self.root / "intake/open").names():
            if (name := entry.removesuffix(".json")) != other_than:
                raise RuntimeError(f"batch {name!r} must be run again first")

    def _journal_entry(self, state: str, name: str) -> Location:
        return self.root / f"intake/{state}/{name}.json"
