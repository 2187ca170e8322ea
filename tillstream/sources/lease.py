"""File-based leases that let other applications detect an active writer."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from tillstream.sources.files import FileSystem

# A lease expires this many seconds after the writer's last heartbeat.
LEASE_SECONDS = 120
_RELEASED = "released"


class StoreBusyError(RuntimeError):
    """Raised when a job tries to modify tables that have another active writer."""


class Lease:
    """A lease file that its ``holder`` renews with a heartbeat, so that it expires after a crash.

    Guards against overlapping scheduled runs. It is not a lock: two writers that start simultaneously both acquire it.
    """

    def __init__(self, files: FileSystem, path: str, holder: str):
        self._files = files
        self._path = path
        self._holder = holder

    def is_held(self) -> bool:
        return (
            self._files.exists(self._path)
            and self._files.read_text(self._path) != _RELEASED
            and self._files.modified_at(self._path) + LEASE_SECONDS > time.time()
        )

    def require_free(self) -> None:
        if self.is_held():
            raise StoreBusyError(
                f"a running {self._holder} holds {self._path}; stop it or wait for it"
            )

    @contextmanager
    def hold(self) -> Iterator[None]:
        self.require_free()
        stop_event = threading.Event()

        def run_heartbeat() -> None:
            while not stop_event.wait(LEASE_SECONDS / 4):
                self._renew()

        self._renew()
        heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()
            self._files.write_text(self._path, _RELEASED)

    def _renew(self) -> None:
        self._files.write_text(self._path, "held")
