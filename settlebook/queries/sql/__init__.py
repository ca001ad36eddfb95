"""DuckDB reference SQL that defines query results from the input tables, independently of the Spark code.

A file may begin with `-- uses: a, b` to include other files as CTEs. `-- uses: a=c` includes file `c` under
the alias `a`. The alias also applies to transitive dependencies, so one definition can serve several inputs.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def has_definition(name: str) -> bool:
    """Return whether a query has reference SQL. Approximate and model-based queries have none."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Load `<name>.sql` as a self-contained statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def load_with_dependencies(file_name: str) -> str:
        sql = files(__name__).joinpath(f"{file_name}.sql").read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        for dependency in (
            first_line.removeprefix(_USES_DIRECTIVE).split(",")
            if first_line.startswith(_USES_DIRECTIVE)
            else ()
        ):
            cte_name, _, source = dependency.strip().partition("=")
            if cte_name not in ctes:
                ctes[cte_name] = load_with_dependencies(source or cte_name)
        return sql

    ctes["final_result"] = load_with_dependencies(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM final_result"
