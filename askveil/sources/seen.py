"""An index that says which stored outcomes a batch has to be compared with.

Copies of a delivery agree in their id and their time of arrival. So each batch leaves a footprint
per day: its range of ids, and a bit for each five minutes in which any of its rows arrived. Two
batches whose footprints do not meet share no delivery. A footprint is the name of an empty folder,
so one listing gives a whole day's, and no file is opened for a batch that is ruled out.

Outcomes without a footprint, such as compacted or restored ones, are never ruled out. The index can
therefore be lost or removed at any time, and the de-duplication stays exact.
"""

import hashlib
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    floor,
    lit,
    pmod,
    regexp_extract,
    unix_seconds,
    when,
    xxhash64,
)

from askveil.functions.times import utc_day
from askveil.sources.batches import StoredTable
from askveil.sources.folders import Location
from askveil.sources.tables import FILE_PREFIX

SLOT_SECONDS = 300
LANDING_BUCKETS = 4_096


def outcome_period() -> Column:
    """The folder in which the outcome of an ``origin`` is stored and looked up.

    A file may land again at another time, so files go by the folder that they landed in.
    """
    origin = col("origin")
    landing = pmod(xxhash64(regexp_extract(origin, "(?s).*/", 0)), LANDING_BUCKETS)
    return (
        when(origin.rlike("^(delivery|notice):"), _received_date())
        .when(
            origin.startswith(FILE_PREFIX),
            concat(lit("files-"), landing.cast("string")),
        )
        .otherwise("other")
    )


def _received_date() -> Column:
    return utc_day(col("received_at")).cast("string")


class _Footprint(NamedTuple):
    slots: int
    low: int
    high: int

    def meets(self, other: "_Footprint") -> bool:
        return (
            bool(self.slots & other.slots)
            and self.low <= other.high
            and other.low <= self.high
        )


@dataclass(frozen=True)
class DeduplicationIndex:
    """The footprints of the batches of a table of ``outcomes``."""

    location: Location
    outcomes: StoredTable

    def enter(self, landed: DataFrame, id_column: str, batch: str) -> DataFrame:
        """Note a batch's footprints, and return the outcomes among which its rows' could be."""
        slot = floor(pmod(unix_seconds("received_at"), 86_400) / SLOT_SECONDS)
        days = landed.groupBy(_received_date()).agg(
            collect_set(slot), F.min(id_column), F.max(id_column)
        )
        footprints = {
            day: _Footprint(sum(1 << slot for slot in slots), low, high)
            for day, slots, low, high in days.collect()
        }
        folders = []
        for day, own in footprints.items():
            folders += self._folders_meeting(day, own)
            name = "_".join(
                [_digest(f"batch=append-{batch}"), *(f"{part:x}" for part in own)]
            )
            (self.location / day / name).make_folder()
        found = self.outcomes.read_folders(folders, merge_schema=False)
        if not folders or id_column not in found.columns:
            return found
        # Within a large file, Parquet's statistics rule out the row groups beyond these ids.
        _, lows, highs = zip(*footprints.values(), strict=True)
        return found.filter(col(id_column).between(min(lows), max(highs)))

    def of_files(self, files: DataFrame) -> DataFrame:
        """The outcomes among which those of some landed files could be."""
        periods = files.select(outcome_period()).distinct().collect()
        return self.outcomes.read(periods=(period for (period,) in periods))

    def _folders_meeting(self, day: str, footprint: _Footprint) -> list[str]:
        meetings = defaultdict(bool)
        for digest, *parts in (
            name.split("_") for name in (self.location / day).names()
        ):
            meetings[digest] |= footprint.meets(
                _Footprint(*(int(part, 16) for part in parts))
            )
        names = (self.outcomes.location / f"period={day}").visible_names()
        return [
            f"period={day}/{name}"
            for name in names
            if meetings.get(_digest(name), True)
        ]


def _digest(folder: str) -> str:
    return hashlib.sha256(folder.encode()).hexdigest()[:32]
