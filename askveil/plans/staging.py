"""Helpers that avoid recomputing expensive expressions and DataFrames."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from askveil.functions.arrays import record
from askveil.plans.sizing import is_small
from askveil.sources.folders import Location, Scratch

CONCURRENT_JOBS = 8

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def expand_struct_once(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into new columns, evaluating it once per row regardless of downstream use.

    Predicate pushdown copies a projection's expressions into the filter, which would parse the
    same JSON repeatedly. Spark cannot push such a filter through a generator, and a single-row
    generator adds negligible overhead.
    """
    return rows.select("*", inline(array(struct)))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row. See ``expand_struct_once``."""
    return expand_struct_once(rows, record(**columns))


def _write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize rows in the shared checkpoint folder so they survive executor loss.

    The files are kept until the enclosing ``scratch_scope`` exits or, if there is none, until the
    application ends.
    """
    scratch = Scratch(rows.sparkSession, "stage")
    if scope := _scope.get():
        scope.enter_context(scratch)
    return _write_and_read(rows, scratch / "rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized by a block or job on exit. It must not return a DataFrame."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough to recompute cheaply."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows for a ``with`` block, deleting them on exit so no copy of PHI remains."""
    with Scratch(rows.sparkSession, "stage") as scratch:
        yield _write_and_read(rows, scratch / "rows")


def staged_if_large(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Like ``materialize_if_large``, but scoped to a ``with`` block."""
    return nullcontext(rows) if is_small(rows) else staged(rows)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently within the caller's ``scratch_scope``.

    Waits for all actions to finish, then raises any failure or returns their results in order.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
