"""Brute-force DuckDB reference queries that tests use to verify some of the corpus jobs."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Read the query in ``<name>.sql``, which expects its input tables as views."""
    return files(__package__).joinpath(f"{name}.sql").read_text("utf-8")
