"""A lease-based distributed lock for jobs that share a directory, using only atomic renames.

The directory holds a single token, and a job acquires the lock by renaming it. The holder renames
it periodically as a heartbeat. If the name does not change for a full lease period, the holder is
presumed dead and the lock is taken over. No clocks are compared, so jobs can run on different
machines. A job that only stalled detects the takeover when it renews its leases, which it does just
before publishing rows.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from threading import Event, Lock, Thread

from askveil.sources.folders import Location

LEASE_SECONDS = 120.0

_FREE_TOKEN = "free"
_POLL_INTERVAL_SECONDS = 0.02


class LeaseLostError(RuntimeError):
    """Raised when a stalled job's lease expired and was taken over. The job can be rerun."""


class _Lease:
    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._token = _take(folder)
        self._renaming = Lock()

    def renew(self) -> None:
        with self._renaming:
            self._token = self._token and _claim_token(self._folder, self._token)
        self.check()

    def release(self) -> None:
        if self._token and not (self._folder / self._token).try_rename(
            self._folder / _FREE_TOKEN
        ):
            self._token = None

    def check(self) -> None:
        if not self._token:
            raise LeaseLostError(
                f"this job stalled, and another took its turn at {self._folder.path}"
            )


_held: ContextVar[tuple[_Lease, ...]] = ContextVar("held_turns", default=())


@contextmanager
def turn(folder: Location) -> Iterator[None]:
    """Lock ``folder`` across jobs and threads, blocking until it is free. Not reentrant."""
    lease, stop_event = _Lease(folder), Event()

    def send_heartbeats() -> None:
        with suppress(LeaseLostError):
            while not stop_event.wait(LEASE_SECONDS / 4):
                lease.renew()

    heartbeat = Thread(target=send_heartbeats, daemon=True)
    context_token = _held.set((*_held.get(), lease))
    heartbeat.start()
    try:
        yield
    finally:
        _held.reset(context_token)
        stop_event.set()
        heartbeat.join()
        lease.release()
    lease.check()


def renew_leases() -> None:
    """Renew every lease the caller holds, so that each is valid for a full lease period.

    Raises:
        LeaseLostError: If a lease was taken over. Data prepared under it must not be published.
    """
    for lease in _held.get():
        lease.renew()


def _take(folder: Location) -> str:
    if not folder.exists():
        staging_dir = Location(folder.spark, f"{folder.path}-{uuid.uuid4().hex}")
        (staging_dir / _FREE_TOKEN).make_folder()
        staging_dir.try_rename(folder)
    last_token, changed_at = None, time.monotonic()
    while True:
        token = next(iter(folder.visible_names()), None)
        if token != last_token:
            last_token, changed_at = token, time.monotonic()
        is_expired = time.monotonic() - changed_at > LEASE_SECONDS
        if is_expired and token is None:
            raise FileNotFoundError(
                f"{folder.path} has lost its token; remove the empty folder"
            )
        if (token == _FREE_TOKEN or is_expired) and (
            claimed_token := _claim_token(folder, token)
        ):
            return claimed_token
        time.sleep(_POLL_INTERVAL_SECONDS)


def _claim_token(folder: Location, token: str) -> str | None:
    """Rename the token and return its new name, or ``None`` if another job renamed it first."""
    new_token = f"held-{uuid.uuid4().hex}"
    return new_token if (folder / token).try_rename(folder / new_token) else None
