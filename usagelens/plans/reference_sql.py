"""DuckDB statements that state what some named queries return.

Each ``.sql`` file in ``sql/`` is a complete query over the tables registered as views
under their own names (``click_events``, ``landing_files``, ...), written independently of
the Spark plan, so that tests can compare the two.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("usagelens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("usagelens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
