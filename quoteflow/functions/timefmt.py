"""Zone-independent time helpers.

Quote times are written and read as UTC wall-clock text. These helpers do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.schemas import QUOTE_TIME_FORMAT

_QUOTE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
MICROS_PER_SECOND = 1_000_000


def parse_quote_time(text: Column) -> Column:
    """Read exactly yyyy-MM-dd'T'HH:mm:ss as a UTC instant; null otherwise."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+0000")),
                                F.lit(QUOTE_TIME_FORMAT + "Z"))
    return F.when(text.rlike(_QUOTE_TIME_SHAPE), parsed)


def format_quote_time(ts: Column) -> Column:
    """Write an instant as yyyy-MM-dd'T'HH:mm:ss UTC wall-clock text."""
    second = F.pmod(F.unix_seconds(ts), F.lit(86_400))
    return F.when(ts.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d", utc_date(ts).cast("string"), floor_div(second, 3600),
        F.pmod(floor_div(second, 60), F.lit(60)), F.pmod(second, F.lit(60))))


def truncate_to_second(ts: Column) -> Column:
    """Cut an instant to its whole second (toward the past)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_SECOND)))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a BIGINT column by a positive constant."""
    d = F.lit(divisor).cast("bigint")
    return F.call_function("div", value - F.pmod(value, d), d)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    days = floor_div(F.unix_micros(ts), 86_400 * MICROS_PER_SECOND)
    return F.date_from_unix_date(days.cast("int"))
