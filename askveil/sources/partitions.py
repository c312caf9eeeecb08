"""A commit protocol for partitioned folders that exposes only current files and deletes none.

A change is written to a hidden staging folder and committed with a single rename. The folders it
replaces are then moved to ``_superseded``, and the new ones are moved into place. If the job stops
midway, the next change rolls this one forward first. Spark skips the hidden folders, so reading the
path directly returns each current row once.

Jobs stage their output concurrently and hold a lock only for the renames. A change replaces only
the folders it has read, so concurrent appends are preserved. If any of those folders has already
been replaced, the change is rejected. Like a streaming checkpoint, this requires atomic renames.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import wraps

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from askveil.sources.folders import Location
from askveil.sources.turns import renew_leases, turn

SUPERSEDED = "_superseded"
MAX_ATTEMPTS = 3

_PENDING = "_pending"
_DONE = "_done"
_TURN = "_turn"
_TO_RETIRE = "_to_retire.txt"
_RETIRED = "_retired.txt"
_RENAME_THREADS = 8

# How Spark reports a file that was listed but no longer exists when a task opens it.
_FILE_NOT_FOUND_MARKERS = ("FILE_NOT_EXIST", "FileNotFoundException")


class WriteConflictError(RuntimeError):
    """A concurrent job modified this job's input. Nothing was committed, so it is safe to retry."""


def retried[**P, T](step: Callable[P, T]) -> Callable[P, T]:
    """Decorate a read-then-write step to retry if a concurrent job replaces its input.

    A conflict surfaces as a ``WriteConflictError``, or as a missing file during the read.
    """

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        for _ in range(MAX_ATTEMPTS - 1):
            try:
                return step(*args, **kwargs)
            except WriteConflictError:
                continue
            except (Py4JJavaError, PySparkException) as error:
                if not any(marker in str(error) for marker in _FILE_NOT_FOUND_MARKERS):
                    raise
        return step(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class PartitionedFolder:
    """A partitioned folder that is updated through named commits."""

    location: Location

    def has_change(self, name: str) -> bool:
        """Return whether the named commit is complete. Cost is independent of the commit count."""
        return (self.location / _DONE / name).exists()

    def change(
        self, staging_folder: Location, name: str, replaced: Sequence[str] = ()
    ) -> None:
        """Commit the staged folders and retire the ``replaced`` ones. Idempotent per ``name``."""
        with turn(self.location / _TURN):
            self._complete()
            if self.has_change(name):
                return
            if replaced:
                to_retire = (
                    _minimal_covering_folders(self.location, replaced)
                    or self.location.visible_names()
                )
                (staging_folder / _TO_RETIRE).write_text("\n".join(to_retire))
            renew_leases()
            staging_folder.publish_as(self.location / _PENDING / name)
            self._complete()

    def settle(self) -> None:
        """Roll forward the pending commit, if there is one."""
        if (self.location / _PENDING).names():
            with turn(self.location / _TURN):
                self._complete()

    def check_whole(self) -> None:
        """Raise if a rewrite is only partially applied, as rows may be missing."""
        if self.location.has_match(f"{_PENDING}/*/{{{_TO_RETIRE},{_RETIRED}}}"):
            raise WriteConflictError(
                f"a job is rewriting {self.location.path}; rerun it if it stopped"
            )

    def while_still[T](self, read_fn: Callable[[], T]) -> T:
        """List or open the folder while holding its commit lock. Requires write permission."""
        if not self.location.exists():
            return read_fn()
        with turn(self.location / _TURN):
            self._complete()
            return read_fn()

    def superseded(self) -> list[Location]:
        """Return the locations of superseded and uncommitted data. Only the owner deletes these."""
        archive = self.location / SUPERSEDED
        return [*self.location.drafts(), *([archive] if archive.exists() else [])]

    def _complete(self) -> None:
        for name in (self.location / _PENDING).names():
            pending = self.location / _PENDING / name
            if (pending / _TO_RETIRE).exists():
                self._retire((pending / _TO_RETIRE).read_text().splitlines(), name)
                (pending / _TO_RETIRE).publish_as(pending / _RETIRED)
            _move_contents(pending, self.location)
            pending.publish_as(self.location / _DONE / name)

    def _retire(self, folders: Sequence[str], name: str) -> None:
        def move_to_archive(folder: str) -> None:
            if (self.location / folder).exists():
                (self.location / folder).publish_as(archive / f"by-{name}/{folder}")

        # Superseded rows may be less protected than current ones, so readers must not have access.
        archive = self.location / SUPERSEDED
        archive.make_folder(private=True)
        _rename_concurrently(folders, move_to_archive)


def _minimal_covering_folders(root: Location, folders: Iterable[str]) -> list[str]:
    """Return the fewest folders that cover exactly ``folders``, or ``[]`` for the whole root."""
    subpaths_by_child = defaultdict(list)
    existing = set(root.visible_names())
    for folder in folders:
        name, _, subpath = folder.partition("/")
        subpaths_by_child[name].append(subpath)
    if missing := subpaths_by_child.keys() - existing:
        raise WriteConflictError(
            f"another job has replaced {(root / min(missing)).path}"
        )
    covering_folders = []
    for name, subpaths in subpaths_by_child.items():
        subfolders = (
            _minimal_covering_folders(root / name, subpaths) if all(subpaths) else []
        )
        covering_folders += [f"{name}/{subpath}" for subpath in subfolders] or [name]
    return [] if set(covering_folders) == existing else covering_folders


def _move_contents(source: Location, target: Location) -> None:
    def move(name: str) -> None:
        if (target / name).exists():
            _move_contents(source / name, target / name)
        else:
            (source / name).publish_as(target / name)

    _rename_concurrently(source.visible_names(), move)


def _rename_concurrently(names: Sequence[str], rename: Callable[[str], None]) -> None:
    """Run renames in a thread pool when there are many, since they are I/O-bound."""
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list((pool.map if len(names) > _RENAME_THREADS else map)(rename, names))
