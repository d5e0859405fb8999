"""DuckDB SQL stating what some queries return, over views named as the raw tables.

Each file is named after the query it describes.  Tests run these in DuckDB over
the same Parquet tables and compare the results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
