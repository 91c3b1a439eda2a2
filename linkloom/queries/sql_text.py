"""Helpers for composing SQL statements."""


def with_ctes(statement: str, **ctes: str) -> str:
    """Wrap ``statement`` in a self-contained query that defines each keyword argument as a materialized CTE."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({query})" for name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({statement})"
