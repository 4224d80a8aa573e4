"""Convert event IDs such as ``S123`` to and from numeric keys for use elsewhere. Jobs keep the string form."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substr, when


def parse_event_id(event_id: Column) -> Column:
    """Parse the ASCII digits after the first character as a bigint. Return null for any other input."""
    digits = substr(event_id, lit(2))
    return when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))


def format_event_id(numeric_id: Column) -> Column:
    return concat(lit("S"), numeric_id.cast("string"))
