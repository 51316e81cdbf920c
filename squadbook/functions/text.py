"""String parsing and formatting expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match decimal numbers only. A cast alone would also accept "NaN", "4f" and hexadecimal floats.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the non-null name parts with a space."""
    return F.concat_ws(" ", first_name, last_name)


def parse_finite_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not a finite number."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def format_id_list(ids: Column | str) -> Column:
    """Format an array of ids as a comma-separated string in ascending order."""
    return F.array_join(F.sort_array(ids).cast("array<string>"), ",")


def format_decimal_comma(amount: Column) -> Column:
    """Format an amount to one decimal place with a decimal comma, never in scientific notation."""
    return F.translate(amount.cast("decimal(38,1)").cast("string"), ".", ",")
