"""String expressions for normalizing station names, parsing numbers and validating JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, json_array_length, lit, translate, trim, when

from dockcast.functions import ColumnOrName, as_column
from dockcast.functions.numeric import finite_or_null

# Accented letters replaced during name normalization, and their ASCII equivalents.
CARON_LETTERS = "ščžŠČŽ"
PLAIN_LETTERS = "sczSCZ"

_DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def normalize_station_name(name: ColumnOrName) -> Column:
    """Strip carons to get the station name used by the forecasters and the map. Preserves case and other accents."""
    return translate(name, CARON_LETTERS, PLAIN_LETTERS)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with optional sign, exponent and padding. Return null for anything else."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_DECIMAL_NUMBER), finite_or_null(trimmed.try_cast("double"))
    )


def zero_fill(text: ColumnOrName) -> Column:
    """Like :func:`parse_number`, but return 0 for null or blank input."""
    return when(trim(text) != "", parse_number(text)).otherwise(0.0)


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON value."""
    # Spark's parsers stop after the first value, so wrap the text in an array to detect trailing garbage.
    wrapped = concat(lit("["), as_column(text), lit(",0]"))
    return json_array_length(wrapped).eqNullSafe(2)
