"""What the queries return, stated a second time in plain DuckDB SQL, so that tests can compare the two."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_CTES = "shared_terms"


def list_sql_queries() -> list[str]:
    """The queries whose whole result is stated. Models and estimates only have ``exact_parts/<name>``."""
    return sorted(
        {
            file.name.removesuffix(".sql")
            for file in _SQL_DIR.iterdir()
            if file.is_file()
        }
        - {_SHARED_CTES}
    )


def load_query_sql(name: str) -> str:
    """One statement over the input tables, with the terms that all statements share put in front."""
    terms, statement = (
        (_SQL_DIR / f"{part}.sql").read_text("utf-8") for part in (_SHARED_CTES, name)
    )
    return f"{terms}SELECT * FROM (\n{statement})"
