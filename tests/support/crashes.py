"""Fault injection for crashing a job immediately before or after it publishes."""

from collections.abc import Callable

from ciranda.sources.store import Store


class SimulatedCrash(Exception):
    """Raised to simulate abrupt termination of the application."""


class CrashInjector:
    """Injects crashes scheduled by tests. Each targets one version of one store and fires once."""

    def __init__(self):
        self._planned: set[tuple[str, int, str]] = set()

    def plan(self, root: str, version: int, phase: str) -> None:
        """Schedule a crash ``before`` or ``after`` the store publishes the version."""
        self._planned.add((root, version, phase))

    def around(self, publish: Callable[[Store], None]) -> Callable[[Store], None]:
        def publish_or_crash(store: Store) -> None:
            self._crash_if_planned((store.root, store.version + 1, "before"))
            publish(store)
            self._crash_if_planned((store.root, store.version, "after"))

        return publish_or_crash

    def _crash_if_planned(self, crash_point: tuple[str, int, str]) -> None:
        if crash_point in self._planned:
            self._planned.remove(crash_point)
            raise SimulatedCrash("stopped by the test")
