"""Date parsing for order dates written in several formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted order-date shapes, tried in this order, each with the rewriting that puts its parts in ISO order:
#   yyyy-M-d   (ISO, month and day may be unpadded)
#   d/M/yyyy   (slashes: day first)
#   M-d-yyyy   (dashes with the year last: month first)
# A day or month at either end of the text may have two more zeros in front.  Year 0 is no real date.
_YEAR, _MIDDLE, _END = "((?!0000)[0-9]{4})", "([0-9]{1,2})", "0{0,2}([0-9]{1,2})"
ORDER_DATE_SHAPES = {
    rf"^{_YEAR}-{_MIDDLE}-{_END}\z": "$1-$2-$3",
    rf"^{_END}/{_MIDDLE}/{_YEAR}\z": "$3-$2-$1",
    rf"^{_END}-{_MIDDLE}-{_YEAR}\z": "$3-$1-$2",
}


def parse_order_date(c: Column | str) -> Column:
    """Parse text in one of the accepted shapes to a date; null when none fits.

    The whole value must match, the year has exactly four digits, and the date
    must exist ('31/02/2026' gives null).  Date patterns would cost an
    exception for each one that does not fit a value, so text is put in ISO
    order and cast.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.when(c.rlike(shape), F.regexp_replace(c, shape, iso_order).try_cast("date"))
                        for shape, iso_order in ORDER_DATE_SHAPES.items()])


# Formats tried, in order, by the exploratory lenient parser.  Month-first
# forms come before day-first ones, as a format guesser for US exports would.
LENIENT_FORMATS: tuple[str, ...] = (
    "yyyy-M-d",
    "yyyy/M/d",
    "M-d-yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
    "yyyyMMdd",
    "d MMM yyyy",
    "MMM d yyyy",
    "MMMM d yyyy",
    "yyyy-M-d H:m",
    "yyyy-M-d H:m:s",
    "yyyy-M-d'T'H:m:s",
)


def parse_date_lenient(c: Column | str, formats: tuple[str, ...] = LENIENT_FORMATS) -> Column:
    """Guess each value's format from a list and return the first date that parses; null otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    attempts = [F.to_date(F.try_to_timestamp(c, F.lit(fmt))) for fmt in formats]
    return F.coalesce(*attempts)


def day_of_timestamp_text(c: Column | str) -> Column:
    """Date in the first ten characters (yyyy-MM-dd) of a stripped timestamp text; null if it is not one."""
    c = F.col(c) if isinstance(c, str) else c
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def iso_date(c: Column | str) -> Column:
    """Date of a text that is a real date written yyyy-MM-dd; null for any other text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def clock_seconds(c: Column | str) -> Column:
    """Seconds since 1970 of a text that is a real date and time written yyyy-MM-ddTHH:mm:ss; null for any other.

    The clock has no zone, so every day has 24 hours.
    """
    c = F.col(c) if isinstance(c, str) else c
    part = lambda start: F.substring(c, start, 2).cast("bigint")
    time = part(12) * 3600 + part(15) * 60 + part(18)
    fits = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    return F.when(fits, F.unix_date(F.substring(c, 1, 10).try_cast("date")).cast("bigint") * 86400 + time)
