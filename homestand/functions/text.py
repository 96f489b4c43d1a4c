"""Column expressions for normalizing codes, names and headers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, replace, upper, when

from homestand.frames import as_column

# Characters with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def team_code(text: Column | str) -> Column:
    """Trim and uppercase a team code. Trimming is slow, so it is skipped for codes that are already normalized."""
    code = as_column(text)
    return when(code.rlike(r"\A[A-Z0-9]++\z"), code).otherwise(upper(strip(code)))


def match_key(text: Column | str) -> Column:
    """Normalize a name into a join key that ignores case and surrounding whitespace."""
    return lower(upper(strip(text)))


def header_name(text: Column | str) -> Column:
    """Convert a table header to a column name: trim, lowercase and replace each space with an underscore."""
    return replace(lower(strip(text)), lit(" "), lit("_"))
