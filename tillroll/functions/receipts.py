"""Column expressions for parsing receipt line fields. Malformed values yield null and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    day,
    expr,
    floor,
    format_string,
    lit,
    make_timestamp_ntz,
    pmod,
    regexp_extract,
    rlike,
    substring,
    substring_index,
    translate,
    when,
    year,
)

LATENESS_THRESHOLD = "INTERVAL 2 HOURS"

_HOUR_STRINGS = sorted({f"{hour:0{width}}" for hour in range(24) for width in (1, 2)})


def shop_number(shop: Column | str = "shop") -> Column:
    """Extract the first digit sequence in a shop label, if it fits in 32 bits: ``Sklep027 till 2`` gives 27."""
    return regexp_extract(shop, "[0-9]+", 0).try_cast("int")


def product_number(text: Column) -> Column:
    """Parse a product id, or return null unless the text consists of 1 to 18 ASCII digits."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_amount(text: Column | str = "net_value") -> Column:
    """Parse a decimal amount of up to nine integer digits, with an optional minus sign and up to two decimals."""
    is_valid = rlike(text, lit(r"\A-?[0-9]{1,9}([.,][0-9]{1,2})?\z"))
    return when(is_valid, translate(text, ",", ".").try_cast("decimal(11,2)"))


def hour_text(time: Column | str = "receipt_time") -> Column:
    """Return the raw text before the first colon. It is not validated or normalized: ``7`` and ``07`` differ."""
    return substring_index(time, ":", 1)


def clock_hour(time: Column | str = "receipt_time") -> Column:
    """Parse the hour (0 to 23), or return null unless the time starts with a one- or two-digit hour and a colon."""
    hour_str = hour_text(time)
    return when(
        hour_str.isin(_HOUR_STRINGS) & contains(time, lit(":")), hour_str.cast("int")
    )


def format_time_of_day(day_fraction: Column) -> Column:
    """Format a spreadsheet time (a fraction of a day) as ``H:MM``, rounded to the nearest minute."""
    minutes = F.round(day_fraction * 1440).try_cast("bigint")
    formatted = format_string("%d:%02d", floor(minutes / 60), pmod(minutes, lit(60)))
    return when(minutes.isNotNull(), formatted)


def is_valid_month(month: Column | str = "year_month") -> Column:
    """Check whether the value is a valid ``yyyy-mm`` month. Valid values sort chronologically."""
    return rlike(month, lit(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"))


def month_number(month: Column | str = "year_month") -> Column:
    """Convert a valid month to an index that increases by one per calendar month."""
    return substring(month, 1, 4).try_cast("int") * 12 + substring(
        month, 6, 2
    ).try_cast("int")


def format_month(month_index: Column) -> Column:
    """Format an index from ``month_number`` as ``yyyy-mm``."""
    return format_string(
        "%04d-%02d", floor((month_index - 1) / 12), (month_index - 1) % 12 + 1
    )


def is_late() -> Column:
    """Check whether a scan was sent more than two hours after the sale. Null if ``sold_at`` is null."""
    return col("sent_at") > col("sold_at") + expr(LATENESS_THRESHOLD)


def start_of_period(timestamp: Column | str, minutes: int) -> Column:
    """Truncate a timestamp to the start of its wall-clock period. ``minutes`` must divide 60 evenly.

    ``date_trunc`` is not equivalent: it converts through the session time zone, which shifts times
    that fall in a daylight-saving gap.
    """
    minute = F.minute(timestamp)
    return make_timestamp_ntz(
        year(timestamp),
        F.month(timestamp),
        day(timestamp),
        F.hour(timestamp),
        minute - minute % minutes,
        lit(0),
    )


def period_number(timestamp: Column | str, hours: int) -> Column:
    """Return the start of a timestamp's ``hours``-long period within its day, as a number like 2025010612."""
    date_key = (
        year(timestamp).cast("bigint") * 10_000
        + F.month(timestamp) * 100
        + day(timestamp)
    )
    return date_key * 100 + F.hour(timestamp) - F.hour(timestamp) % hours
