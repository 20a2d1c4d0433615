"""Plain-SQL equivalents of the jobs with exact results, used to cross-check them on DuckDB.

Each ``<job>.sql`` is stored next to its job and references the raw tables by name. A header line such as
``-- builds on: labeled_panel`` declares dependencies on other statements, which it can then query as tables.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- builds on:"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements, including those used only as dependencies."""
    return list(_find_sql_files())


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs."""
    sql_files, ctes = _find_sql_files(), {}

    def collect_dependencies(sql: str) -> None:
        header = sql.lstrip().splitlines()[0]
        if header.startswith(_DEPENDENCY_PREFIX):
            for name in (
                header.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
            ):
                body = sql_files[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes.setdefault(name, f"{name} AS (\n{body})")

    collect_dependencies(statement)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def plain_sql(name: str) -> str:
    """Return a job's SQL statement with its dependencies inlined."""
    return inline_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))
