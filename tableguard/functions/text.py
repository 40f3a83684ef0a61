"""Text helpers expressed with built-in Spark functions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed when stripping a line: ASCII white space plus the other
# characters Unicode (and Python's str.strip) treat as white space.
WHITE_SPACE = (
    r"[\s\u001c-\u001f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

LINE_BREAK = r"\r\n|\r|\n"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same characters as a plain set, for Spark's character-set trim.
WHITE_SPACE_CHARS = "".join(
    chr(c) for c in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
)


def strip(c: Column | str) -> Column:
    """Remove white space (Unicode included) from both ends."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return strip(F.regexp_replace(col_of(c), f"{WHITE_SPACE}+", " "))


def split_lines(c: Column | str) -> Column:
    """Split text into lines at LF, CRLF or CR, keeping empty lines."""
    return F.split(col_of(c), LINE_BREAK, -1)


def first_line(c: Column | str) -> Column:
    """The text up to its first line break."""
    return F.try_element_at(split_lines(c), F.lit(1))


def norm_lower(c: Column | str) -> Column:
    """Trimmed and lower-cased, the form names and labels compare in."""
    return F.lower(strip(c))


def parse_stamp(c: Column | str) -> Column:
    """Read a `YYYYMMDD_HHMMSS` string as a UTC timestamp; NULL when malformed."""
    s = col_of(c)
    return F.when(
        s.rlike(r"^[0-9]{8}_[0-9]{6}$"),
        F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX")),
    )


def utc_wall_clock(ts: Column | str) -> Column:
    """Shift an instant so session-time-zone functions see its UTC wall clock."""
    return F.to_utc_timestamp(col_of(ts), F.current_timezone())


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.to_date(F.date_trunc("month", utc_wall_clock(ts)))
