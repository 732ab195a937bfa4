"""SQL identifier and literal formatting. Wide expressions are much faster to build as a string."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return col(quote(name))


def literal(number: float) -> str:
    """Format a number as a SQL bigint or double constant without loss of precision."""
    return (
        f"bigint('{number}')"
        if isinstance(number, int)
        else f"double('{float(number)!r}')"
    )
