"""Log of erasures and retention cutoffs, enforced by every job that adds rows to a lake."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from askveil.plans.staging import materialize
from askveil.sources.batches import StoredTable
from askveil.sources.folders import Location

NO_CUTOFF = datetime(1, 1, 2, tzinfo=UTC)

_TIME_FORMAT = "%Y%m%dT%H%M%S.%fZ"


@dataclass(frozen=True)
class Erasures:
    """A log of erased forms and of the retention cutoff before which each store's data expired."""

    location: Location

    def exist(self) -> bool:
        """Return whether the log has any entries."""
        return self.location.exists()

    def forms(self) -> DataFrame:
        """Return the ``form_id`` of each erased form."""
        return self._table("requested").read()

    def cutoff(self, store: str) -> datetime:
        """Return the latest retention cutoff applied to a store, or ``NO_CUTOFF`` if none."""
        timestamps = map(
            datetime.fromisoformat, (self.location / "cutoffs" / store).names()
        )
        return max(timestamps, default=NO_CUTOFF)

    def cutoffs(self) -> dict[str, datetime]:
        """Return the ``cutoff`` of every store that has one."""
        return {
            store: self.cutoff(store) for store in (self.location / "cutoffs").names()
        }

    def state(self) -> tuple[list[str], dict[str, datetime]]:
        """Return a version token that changes whenever an erasure or cutoff is recorded."""
        return self._table("requested").folders(), self.cutoffs()

    def record(self, form_ids: DataFrame, cutoffs: Mapping[str, datetime]) -> None:
        """Record ``form_ids``, which must be distinct, and store cutoffs in the append-only log."""
        new_form_ids = materialize(form_ids.join(self.forms(), "form_id", "left_anti"))
        if not new_form_ids.isEmpty():
            self._table("requested").append(new_form_ids)
        for store, cutoff in cutoffs.items():
            if cutoff > self.cutoff(store):
                marker_name = f"{cutoff.astimezone(UTC):{_TIME_FORMAT}}"
                (self.location / "cutoffs" / store / marker_name).make_folder()

    def take_over(self, other: "Erasures") -> None:
        """Merge the erased forms and cutoffs from another log into this one."""
        if other.exist():
            self.record(other.forms(), other.cutoffs())

    def unswept(self) -> DataFrame:
        """Return the erased forms not yet marked as purged from all stores."""
        return self.forms().join(self._table("swept").read(), "form_id", "left_anti")

    def mark_swept(self, form_ids: DataFrame) -> None:
        """Mark these forms as purged from all stores."""
        self._table("swept").append(form_ids)

    def _table(self, name: str) -> StoredTable:
        table = StoredTable(self.location / name, "form_id string")
        table.settle()
        return table
