"""Column expressions for parsing and cleaning numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when

from homestand.frames import as_column
from homestand.functions.text import strip

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return nanvl(value, lit(None).cast("double"))


def plain_number(text: Column | str) -> Column:
    """Parse a number with an optional sign, decimal point and exponent; return null for anything else.

    A plain cast would also accept ``NaN``, ``Infinity`` and ``72F``. Trimming whitespace is more expensive than
    parsing, so it is only a fallback for text that fails to parse as is.
    """
    candidates = as_column(text), strip(text)
    return coalesce(
        *(
            when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
            for col in candidates
        )
    )
