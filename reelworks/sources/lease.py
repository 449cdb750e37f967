"""A file-based lease that prevents concurrent runs of a job and expires if its holder is killed."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from reelworks.sources.folder import Folder


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def hold_lease(
    folder: Folder, lease_seconds: float = 300
) -> Iterator[Callable[[], None]]:
    """Hold the lease on ``folder``, yielding a function that renews it or raises ``AlreadyRunningError``.

    The highest-numbered file stores the lease's expiry time. A run acquires, renews and releases the lease by
    publishing the next sequence number, which only one run can do. A killed run stops renewing, so its lease expires.
    A stalled run's lease also expires, so callers must call the renewal function before publishing each output.
    """
    lease_files = folder.names()
    if lease_files and float(folder.read_text(lease_files[-1])) > time.time():
        raise AlreadyRunningError(f"another run holds the lease in {folder.location}")
    sequence_number = int(lease_files[-1]) if lease_files else 0
    lock, stop_event = threading.Lock(), threading.Event()

    def renew_lease(ttl_seconds: float = lease_seconds) -> None:
        nonlocal sequence_number
        with lock:
            try:
                folder.publish_text(
                    f"{sequence_number + 1:09d}", str(time.time() + ttl_seconds)
                )
            except FileExistsError as exc:
                raise AlreadyRunningError(
                    f"another run took the lease in {folder.location}"
                ) from exc
            sequence_number += 1

    def run_heartbeat() -> None:
        # A lost lease cannot be reacquired, so the caller still gets the error on its own next renewal.
        with suppress(AlreadyRunningError):
            while not stop_event.wait(lease_seconds / 3):
                renew_lease()

    renew_lease()
    heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        yield renew_lease
    finally:
        stop_event.set()
        heartbeat_thread.join()
        renew_lease(-lease_seconds)
