"""DuckDB SQL that states what some queries return, over the tables as views. Tests compare both.

``{{name}}`` in a statement stands for the subquery or expression in ``parts/name.sql``.
"""

import re
from importlib.resources import files


def get_query_sql(name: str) -> str:
    """The SQL for the query called ``name``."""
    text = files(__package__).joinpath(f"{name}.sql").read_text("utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda part: f"(\n{get_query_sql(f'parts/{part[1]}')})", text
    )
