"""Safe quoting of identifiers and literals in Spark SQL."""

import re
from collections.abc import Iterable

Sql = str
Constant = bool | int | float | str | None

# ``$`` is escaped too, because Spark substitutes ``${name}`` in SQL text before parsing it.
_NEEDS_ESCAPE = re.compile(r"[^ -~]|['\\$]")


def quoted(name: str) -> Sql:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> Sql:
    """Format a Python constant as a SQL literal that Spark parses to exactly the same value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return "'" + _NEEDS_ESCAPE.sub(_escape, value) + "'"


def literals(values: Iterable[Constant]) -> Sql:
    """Format constants as comma-separated SQL literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def _escape(match: re.Match[str]) -> str:
    code_point = ord(match.group())
    return f"\\u{code_point:04x}" if code_point <= 0xFFFF else f"\\U{code_point:08x}"
