"""Text column builders.

All of these return native Spark ``Column`` expressions, so they run inside
the JVM on whole tables and never call back into Python.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts (Unicode White_Space plus the
# information separators U+001C..U+001F); none lies above U+3000.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; blank text becomes ''.

    Spaces go first, which is cheap.  Only text that then still begins or ends with
    something else than a visible ASCII character is compared with all white space.
    """
    text = F.trim(_col(c))
    visible = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(visible, text).otherwise(F.btrim(text, F.lit(UNICODE_WHITESPACE)))


def null_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """Null a value exactly equal to one of ``tokens`` (compared before stripping)."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def capitalize(c: Column | str) -> Column:
    """First character upper case, the rest lower case ('wrong SIZE' -> 'Wrong size')."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2), F.length(c))))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Other characters are unchanged, so "o'neil-SMITH" gives "O'Neil-Smith" and
    "3d tv" gives "3D Tv".  Spark's ``initcap`` only splits on spaces, so the
    value is cut into letter and non-letter runs and each letter run is
    capitalised.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), capitalize(r)).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def kv_value(c: Column | str) -> Column:
    """Value of a ``key=value`` log field.

    The text between the field's first and second '=' is taken ('' when
    nothing follows the '='; null when there is no '='), then stripped.  The
    key name is ignored.  Stripping the whole field first would change
    nothing: white space at its ends can only belong to the discarded key or
    to the value, which is stripped anyway.
    """
    c = _col(c)
    value = F.substring_index(F.substring_index(c, "=", 2), "=", -1)
    return strip_ws(F.when(F.contains(c, F.lit("=")), value))


def case_rule(name: str, c: Column, upper: Iterable[str], title: Iterable[str],
              lower: Iterable[str], capital: Iterable[str]) -> Column:
    """Apply the case rule configured for column ``name``: upper, title, lower, capitalise, in that precedence."""
    if name in upper:
        return F.upper(c)
    if name in title:
        return title_case(c)
    if name in lower:
        return F.lower(c)
    if name in capital:
        return capitalize(c)
    return c
