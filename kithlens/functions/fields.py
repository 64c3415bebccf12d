"""Column expressions for delimited text. Fields are not quoted or trimmed, and an empty field means null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

# Casts alone are too lenient: they accept padding and a plus sign.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
FRACTION_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([Ee]-?[0-9]+)?\z"


def split_line(line: Column, sep: str) -> Column:
    """Split a line into an array on the single character `sep`, keeping trailing empty fields."""
    if len(sep) != 1 or sep.isalnum():
        raise ValueError(
            f"the separator must be one character that is no letter or digit, not {sep!r}"
        )
    return F.split(line, "\\" + sep, -1)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if it is empty or invalid."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(FRACTION_PATTERN), text.try_cast(data_type))
    return F.when(text != "", text.try_cast(data_type))


def join_fields(columns: Sequence[str], sep: str) -> Column:
    """Concatenate `columns` into a delimited line, writing nulls as empty fields."""
    return F.concat_ws(
        sep, *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    )


def replace_separators(text: Column, sep: str) -> Column:
    """A text with a space for each separator or line break in it."""
    for character in (sep, "\n", "\r"):
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def join_sanitized_fields(columns: Sequence[str], sep: str) -> Column:
    """Concatenate `columns` into a delimited line, sanitizing values to guarantee one field per column."""
    return F.concat_ws(
        sep, *[replace_separators(join_fields([name], sep), sep) for name in columns]
    )


def contains_separator(schema: StructType, sep: str) -> Column:
    """Check whether any string column contains the separator or a line break, which the format cannot escape."""
    text = F.concat_ws(
        "", *[field.name for field in schema if isinstance(field.dataType, StringType)]
    )
    return text.contains(sep) | text.contains("\n") | text.contains("\r")


def fingerprint(text: Column) -> Column:
    """Return a 64-bit hash of `text` for equality comparisons, preserving nulls."""
    return F.when(text.isNotNull(), F.xxhash64(text))


def access_report_text(total: Column, distinct: Column) -> Column:
    """Format the total and distinct visit counts for the access report. The space before the comma is intentional."""
    return F.concat(
        F.lit("Total: "),
        total.cast("string"),
        F.lit(" , Distinct: "),
        distinct.cast("string"),
    )
