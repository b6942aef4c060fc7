"""What the jobs compute, stated independently in plain DuckDB SQL; the tests compare the two.

Each file is one ``SELECT`` over the input tables and over other files, by their names.
"""

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN|PIVOT)\s+(\w+)")


def available() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def _collect_query_parts(name: str, parts: dict[str, str]) -> None:
    text = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    for used in _TABLE_REFERENCE_PATTERN.findall(text):
        if used in available() and used not in parts:
            _collect_query_parts(used, parts)
    parts[name] = text


def statement(name: str) -> str:
    """The named file as one statement, with all files that it builds on as common table expressions."""
    parts: dict[str, str] = {}
    _collect_query_parts(name, parts)
    return (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
        + f"\nSELECT * FROM {name}"
    )
