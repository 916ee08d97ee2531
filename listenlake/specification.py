"""Reference queries in DuckDB SQL that define the expected results for testing the Spark code.

Each statement lives in a ``sql`` directory next to the code it specifies and favours clarity over
speed. A ``-- uses: a, b`` directive exposes other statements as tables. The ``(text)${stripped}``
and ``(text)${folded}`` macros provide two string operations that DuckDB lacks.
"""

import re
from pathlib import Path
from string import Template

from listenlake.functions.text import WHITE_SPACE

_PACKAGE_DIR = Path(__file__).parent

# The most common lowercase letters for which casefold() differs from lower().
_SPECIAL_CASEFOLD_CHARS = "ßſµςﬀﬁﬂﬃﬄﬅﬆ"

_SQL_MACROS = {
    "stripped": ".trim({})".format(
        " || ".join(f"chr({ord(space)})" for space in WHITE_SPACE)
    ),
    "folded": f".replace('İ', '{'İ'.casefold()}').lower()"
    + "".join(
        f".replace('{letter}', '{letter.casefold()}')"
        for letter in _SPECIAL_CASEFOLD_CHARS
    ),
}


def build_specification_sql(name: str, *extra_folders: Path) -> str:
    """Build the named statement as one query over the source tables, with dependencies as CTEs."""
    paths = {
        path.stem: path
        for folder in (_PACKAGE_DIR, *extra_folders)
        for path in folder.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def load_statement(statement_name: str) -> None:
        sql = paths[statement_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                load_statement(dependency)
        statements.setdefault(
            statement_name, Template(sql).safe_substitute(_SQL_MACROS)
        )

    load_statement(name)
    main_query = statements.pop(name)
    if not statements:
        return main_query
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query})"
