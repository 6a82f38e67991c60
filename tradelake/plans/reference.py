"""Reference SQL, in DuckDB's dialect, stating what several queries return.

Each ``<query>.sql`` file beside this module computes one query's result from views named
after the tables (``trade_messages``, ``trade_base``, ``exchange_regions``). The shared blocks
``decoded``, ``versions``, ``snapshots``, ``bronze`` and ``routed`` are prepended as common table
expressions; a file that needs its own starts with ``WITH`` as usual.
"""

from __future__ import annotations

from importlib import resources

BLOCKS = ("decoded", "versions", "snapshots", "bronze", "routed")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The full SQL text of query ``name``."""
    body = _read(name)
    blocks = ",\n".join(f"{b} AS (\n{_read(b)}\n)" for b in BLOCKS)
    if body[:4].upper() == "WITH":
        return f"WITH {blocks},\n{body[4:].lstrip()}"
    return f"WITH {blocks}\n{body}"


def reference_queries() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in BLOCKS
    )
