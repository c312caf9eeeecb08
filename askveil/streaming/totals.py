"""Streaming aggregates persisted in a table instead of the state store.

Spark's built-in aggregations either keep state for every group indefinitely or drop rows that
arrive after their group is evicted. Here, each micro-batch is aggregated separately and merged with
the stored aggregates of only the affected groups. The stream is therefore stateless, late rows are
always counted, and each trigger reads only the monthly partitions that its rows belong to.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from askveil.plans.ordered import latest_per_key
from askveil.plans.staging import staged
from askveil.sources.batches import StoredTable
from askveil.streaming.runner import parse_batch_number

BATCHES_PER_COMPACTION = 50


@dataclass(frozen=True)
class AggregateTable:
    """A table of aggregates upserted by a single stream. A new checkpoint resets the table.

    Attributes:
        table: The backing table, with a ``period`` derived from the keys and a ``revision`` column.
        keys: The grouping columns.
        merges: Maps each metric column to the aggregate function that merges its partial values.
    """

    table: StoredTable
    keys: Sequence[str]
    merges: Mapping[str, Callable[[str], Column]]

    def read(self) -> DataFrame:
        """Read the current row for each group."""
        return self.newest(self.table.read())

    def newest(self, revisions: DataFrame) -> DataFrame:
        """Deduplicate stored rows, keeping the latest revision of each group."""
        return latest_per_key(revisions, self.keys, ["revision"])[
            revisions.drop("revision").columns
        ]

    def merged(self, one: DataFrame, other: DataFrame) -> DataFrame:
        """Merge two sets of partial aggregates by key."""
        agg_exprs = (
            merge_fn(name).alias(name) for name, merge_fn in self.merges.items()
        )
        return (
            one.unionByName(other, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(*agg_exprs)
        )

    def add(
        self,
        partial_totals: DataFrame,
        batch: str,
        compute_updates: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        reads_all_periods: bool = False,
    ) -> None:
        """Upsert a micro-batch's aggregates, unless the batch has already been committed.

        Args:
            partial_totals: The aggregates of this micro-batch only.
            batch: The batch name.
            compute_updates: Takes the batch aggregates and the stored revisions, and returns the
                rows to upsert.
            reads_all_periods: Whether ``compute_updates`` needs periods beyond those in the batch.
        """
        self.table.settle()
        if self.table.has_change(batch):
            return
        revision = parse_batch_number(batch) + 1
        with staged(partial_totals) as batch_totals:
            periods = [
                period
                for (period,) in batch_totals.select(self.table.period())
                .distinct()
                .collect()
            ]
            periods_to_read = None if reads_all_periods else periods
            stored_df = self.table.read(periods=periods_to_read if revision > 1 else [])
            write_fn = self.table.append if revision > 1 else self.table.replace
            write_fn(
                compute_updates(batch_totals, stored_df).withColumn(
                    "revision", lit(revision)
                ),
                batch,
            )
        self._fold(periods)

    def with_stored(self, new: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Merge the ``new`` aggregates with the latest stored aggregates for the same keys."""
        return self.merged(
            new, self.newest(stored_df.join(new, list(self.keys), "left_semi"))
        )

    def _fold(self, periods: Sequence[str]) -> None:
        """Compact periods that have reached the batch threshold, keeping the latest revisions."""
        for period in periods:
            batch_dirs = self.table.location.matches(f"period={period}/batch=*")
            if len(batch_dirs) >= BATCHES_PER_COMPACTION:
                self.table.rewrite(batch_dirs, self.newest)
