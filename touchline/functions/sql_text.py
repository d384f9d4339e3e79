"""SQL identifier and literal helpers for building expressions over dozens of columns.

Parsing a SQL string takes a single Py4J call, whereas the Column API makes several per operator.
"""

import math


def quoted(name: str) -> str:
    """Escape a column name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a Python float as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def string(value: str) -> str:
    """Format a Python string as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
