"""Writers for job outputs: keyed tables that later runs overwrite by key, objects as files, and alerts."""
from blackbar.sinks.keyed import new_run, read_current, read_outputs, read_run, write_run

__all__ = [
    "new_run",
    "read_current",
    "read_outputs",
    "read_run",
    "write_run",
]
