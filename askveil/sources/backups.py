"""Incremental backups: each snapshot stores only the rows not present in an earlier snapshot."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, lit, split

from askveil.functions.times import instant
from askveil.plans.staging import run_concurrently, scratch_scope
from askveil.sources.erasures import Erasures
from askveil.sources.folders import Location, Scratch
from askveil.sources.increments import Increments
from askveil.sources.lake import Lake
from askveil.sources.partitions import retried
from askveil.sources.turns import renew_leases, turn

# Lake tables that cannot be derived from other tables.
BACKUP_TABLES = (
    "raw",
    "rejected",
    "withdrawn",
    "warnings",
    "request_outcomes",
    "outcomes",
)

_SNAPSHOT_PREFIX = "as-of-"
_SEQUENCE_NUMBER_FILE = "number.txt"


def snapshot_name(as_of: datetime) -> str:
    """Return the snapshot name for a timestamp. Names sort chronologically."""
    return f"{_SNAPSHOT_PREFIX}{as_of.astimezone(UTC):%Y%m%dT%H%M%S.%f}"


def parse_snapshot_time(name: str) -> datetime:
    """Parse the UTC timestamp from a snapshot name."""
    return datetime.fromisoformat(name.removeprefix(_SNAPSHOT_PREFIX)).replace(
        tzinfo=UTC
    )


@dataclass(frozen=True)
class SnapshotPolicy:
    """Snapshot retention policy. The latest snapshot is always retained.

    Attributes:
        days: Number of days to retain every snapshot.
        weeks: Number of weeks to retain each week's last snapshot. Weeks end on Sunday, in UTC.
    """

    days: int = 7
    weeks: int = 13

    def __post_init__(self) -> None:
        if min(self.days, self.weeks) < 0:
            raise ValueError("snapshots cannot be kept for a negative time")

    def select(self, names: Sequence[str], as_of: datetime) -> list[str]:
        """Return the names of the snapshots to retain at ``as_of``, oldest first."""
        timestamps = {name: parse_snapshot_time(name) for name in sorted(names)}
        weekly = set(
            {ts.isocalendar()[:2]: name for name, ts in timestamps.items()}.values()
        )
        base_ttl = timedelta(days=self.days)
        weekly_ttl = timedelta(days=max(self.days, 7 * self.weeks))
        retained = (
            n
            for n, ts in timestamps.items()
            if as_of - ts <= (weekly_ttl if n in weekly else base_ttl)
        )
        return sorted({*retained, *list(timestamps)[-1:]})


@dataclass(frozen=True)
class Backup:
    """A directory of immutable snapshots, each published atomically once complete."""

    location: Location

    @property
    def snapshots(self) -> Location:
        """The directory containing one subdirectory per snapshot."""
        return self.location / "snapshots"

    @property
    def erasures(self) -> Erasures:
        """The lake's erasure log, including erasures made after the snapshots were taken."""
        return Erasures(self.location / "erasures")

    def names(self) -> list[str]:
        """List the restorable snapshots, oldest first."""
        return self.snapshots.visible_names()

    def settings(self, name: str) -> Lake:
        """Return a ``Lake`` holding a snapshot's registry, protection and retention policy."""
        self._up_to(name)
        return Lake(self.location.spark, (self.snapshots / name / "settings").path)

    def has_table(self, name: str, table: str) -> bool:
        """Return whether a snapshot includes the given table from ``BACKUP_TABLES``."""
        return (self.snapshots / name / table).exists()

    def read(self, name: str, table: str = "raw") -> DataFrame:
        """Read a table exactly as it was when the snapshot was taken."""
        chain = self._up_to(name)
        return self._increments(
            table, chain if self.has_table(name, table) else []
        ).read()

    def outline(
        self, name: str, table: str, projection: Callable[..., DataFrame]
    ) -> DataFrame | None:
        """Return a ``projection`` of ``read``, or ``None`` if a second read would be as cheap."""
        increments = self._increments(table, self._up_to(name))
        return increments.read(projection) if increments.has_moved_rows() else None

    def stored_rows(self, table: str = "raw") -> DataFrame:
        """Return every backed-up row of a table, with the ``snapshot`` that stored it."""
        rows = self._increments(table, self.names()).stored_rows()
        snapshot = element_at(split("increment", "/"), -2)
        return rows.withColumn("snapshot", snapshot).drop("increment")

    def take(
        self, raw: DataFrame, as_of: datetime, registry: DataFrame | None = None
    ) -> str:
        """Back up the rows of any raw table ingested by ``as_of`` and return the snapshot name."""
        rows = raw.filter(instant(col("ingested_at")) <= lit(as_of))
        return self._add(
            as_of, {"raw": partial(Increments.add_rows, rows=rows)}, registry, {}
        )

    @retried
    def take_lake(self, lake: Lake, as_of: datetime) -> str:
        """Snapshot a lake between two intake batches, naming the snapshot after ``as_of``.

        Intake is blocked only during file listing. Rows written later go into the next snapshot,
        regardless of their timestamps. The backup is retried if a rewrite removes listed files.
        """
        add_table = partial(Increments.add_table, restored_prefix=_SNAPSHOT_PREFIX)
        with lake.at_rest():
            writers = {
                name: partial(
                    add_table, table=table, listed=table.while_still(table.read)
                )
                for name in BACKUP_TABLES
                if (table := getattr(lake, name)).location.exists()
            }
            registry, settings = _read_settings(lake)
        return self._add(as_of, writers, registry, settings)

    @scratch_scope()
    def carry_over(self, names: Sequence[str], target: "Backup") -> None:
        """Copy the given snapshots to a new backup chain, excluding erased and expired rows.

        The new chain is self-contained, and later snapshots build on it incrementally as usual.
        It is published atomically. This is a no-op if ``target`` already has these snapshots.
        """
        spark, names = self.location.spark, sorted(set(names))
        if target.location.qualified() == self.location.qualified():
            raise ValueError(
                "a series never changes, so the new one needs a folder of its own"
            )
        with turn(target.location / "_turn"), Scratch(
            spark, "series", target.snapshots
        ) as scratch:
            if set(names) <= set(existing_names := target.names()):
                return
            if existing_names:
                raise ValueError(f"{target.location.path} already holds another series")
            target.erasures.take_over(self.erasures)
            target_lake = Lake(spark, target.location.path)
            staging_dir = scratch / "snapshots"

            def copy_table(table: str) -> None:
                def drop_erased(rows: DataFrame) -> DataFrame:
                    return (
                        target_lake.without_erased(rows, table)
                        if table in target_lake.stores
                        else rows
                    )

                if output_dirs := {
                    n: staging_dir / n / table
                    for n in names
                    if self.has_table(n, table)
                }:
                    increments = self._increments(table, self._up_to(names[-1]))
                    increments.carry_over(output_dirs, drop_erased, scratch / table)

            def copy_settings(number: int, name: str) -> None:
                _write_settings(
                    staging_dir / name, number, *_read_settings(self.settings(name))
                )

            settings_tasks = [
                partial(copy_settings, *entry) for entry in enumerate(names, 1)
            ]
            run_concurrently(
                spark,
                [
                    *(partial(copy_table, table) for table in BACKUP_TABLES),
                    *settings_tasks,
                ],
            )
            renew_leases()
            staging_dir.publish_as(target.snapshots)

    @scratch_scope()
    def _add(
        self,
        as_of: datetime,
        writers: Mapping[str, Callable[..., None]],
        registry: DataFrame | None,
        settings: Mapping[str, dict | None],
    ) -> str:
        spark = self.location.spark
        with turn(self.location / "_turn"), Scratch(
            spark, "snapshot", self.snapshots
        ) as scratch:
            name = snapshot_name(as_of)
            existing_names = self.names()
            if name in existing_names:
                return name
            if existing_names and name < self._up_to(existing_names[-1])[-1]:
                raise ValueError(f"the series has already reached {existing_names[-1]}")
            staging_dir = scratch / name
            write_tasks = [
                partial(
                    write,
                    self._increments(table, existing_names),
                    target=staging_dir / table,
                )
                for table, write in writers.items()
            ]
            write_tasks.append(
                partial(
                    _write_settings,
                    staging_dir,
                    len(existing_names) + 1,
                    registry,
                    settings,
                )
            )
            run_concurrently(spark, write_tasks)
            renew_leases()
            staging_dir.publish_as(self.snapshots / name)
        return name

    def _up_to(self, name: str) -> list[str]:
        """Return the snapshot chain up to and including ``name``, checking that it is complete."""
        chain = [other for other in self.names() if other <= name]
        if name not in chain:
            raise FileNotFoundError(f"{self.location.path} has no snapshot {name!r}")
        if len(chain) != int(
            (self.snapshots / name / _SEQUENCE_NUMBER_FILE).read_text()
        ):
            raise FileNotFoundError(
                f"a snapshot that {name!r} builds on has been removed"
            )
        return chain

    def _increments(self, table: str, names: list[str]) -> Increments:
        schema = getattr(Lake(self.location.spark, self.location.path), table).schema
        locations = [
            self.snapshots / name / table
            for name in names
            if self.has_table(name, table)
        ]
        return Increments(self.location.spark, schema, locations)


def _read_settings(lake: Lake) -> tuple[DataFrame | None, dict[str, dict | None]]:
    registry = lake.registry.read() if lake.registry.version() else None
    return registry, {name: setting.read() for name, setting in lake.settings.items()}


def _write_settings(
    snapshot: Location,
    number: int,
    registry: DataFrame | None,
    settings: Mapping[str, dict | None],
) -> None:
    (snapshot / _SEQUENCE_NUMBER_FILE).write_text(str(number))
    settings_lake = Lake(snapshot.spark, (snapshot / "settings").path)
    for key, value in settings.items():
        if value:
            settings_lake.settings[key].write(value)
    if registry is not None:
        settings_lake.registry.replace(registry, snapshot.path.rpartition("/")[2])
