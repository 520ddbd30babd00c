"""Column expressions. Each takes columns or column names and returns a ``Column``."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names containing dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
