"""Reference SQL for the warehouse queries, kept as ``.sql`` files beside their modules.

Each file states in plain SQL over the raw extracts (registered as views under their table
names) what one query returns. Tests run it on an independent engine and compare results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["salesmart.plans", "salesmart.streaming"]
# queries that return the rows of another one
_SAME = {"refresh_warehouse_full": "quality_report", "replica_orders_jdbc": "replica_orders"}


def reference_sql() -> dict[str, str]:
    """All reference queries by query name."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    out |= {name: out[other] for name, other in _SAME.items()}
    return dict(sorted(out.items()))
