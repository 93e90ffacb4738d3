"""Query plans: each public function takes (spark, tables_dir) and returns a
DataFrame, reading the feed tables stored under `tables_dir`."""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The DuckDB statement that states what query `name` returns, used by tests."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
