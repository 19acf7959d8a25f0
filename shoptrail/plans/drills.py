"""Fault injection for testing load recovery."""

from collections.abc import Callable


class PlannedStop(Exception):
    """Raised to simulate a crash during a load."""


def stop_after(table_name: str) -> Callable[[str], None]:
    """Return an ``on_written`` hook that raises ``PlannedStop`` once the named table is written."""

    def hook(written_table: str) -> None:
        if written_table == table_name:
            raise PlannedStop(f"stopped after {written_table}")

    return hook
