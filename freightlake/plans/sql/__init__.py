"""Reference SQL (DuckDB dialect) for reports whose result SQL can state exactly.

Each ``<name>.sql`` file computes the report of the same name over the
feed's tables registered as views (``shipment_messages``,
``bronze_shipments``, ``silver_shipments``). Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference statements, by report name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
