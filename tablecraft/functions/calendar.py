"""Calendar and timestamp expressions on zone-free (TIMESTAMP_NTZ) values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Care is taken to avoid functions whose result on
TIMESTAMP_NTZ input depends on the session time zone: ``timestamp_diff`` and
casts through TIMESTAMP shift by an hour around daylight-saving changes,
while interval subtraction, ``sequence`` and ``make_timestamp_ntz`` do not.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the reading hour in the raw data.
HOUR_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Java datetime pattern letters translated to a regular expression that the
# text must match in full before it is parsed.  Each letter run maps to the
# exact number of digits it stands for.
_PATTERN_DIGITS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def _layout_rule(fmt: str) -> tuple[str, str]:
    """The pattern that text in ``fmt`` matches in full, and the replacement that puts it in ISO order."""
    out, found, i = [], {"yyyy": "1970", "MM": "01", "dd": "01", "HH": "00", "mm": "00", "ss": "00"}, 0
    while i < len(fmt):
        token = next((t for t in _PATTERN_DIGITS if fmt.startswith(t, i)), None)
        if token:
            out.append(f"([0-9]{{{_PATTERN_DIGITS[token]}}})")
            found[token] = f"${sum(part.startswith('(') for part in out)}"
        else:
            out.append(re.escape(fmt[i]))
        i += len(token or fmt[i])
    return "^" + "".join(out) + "$", "{yyyy}-{MM}-{dd} {HH}:{mm}:{ss}".format(**found)


def parse_timestamp(col: Column, fmt: str = HOUR_TEXT_FORMAT, trim: bool = True) -> Column:
    """Parse text as a zone-free timestamp; text of any other layout is NULL.

    The text must match ``fmt`` exactly (after trimming blanks when ``trim``)
    and be a real calendar time (no 30 February).  The parse is independent of
    the session time zone.  Only the letters yyyy, MM, dd, HH, mm and ss with
    literal separators are supported.
    """
    text = F.trim(col) if trim else col
    pattern, order = _layout_rule(fmt)
    iso = text if fmt == HOUR_TEXT_FORMAT else F.regexp_replace(text, pattern, order)
    return F.when(text.rlike(pattern), iso.try_cast("timestamp_ntz"))


def parse_timestamp_strict(col: Column, fmt: str = HOUR_TEXT_FORMAT) -> Column:
    """Parse text as a zone-free timestamp and fail the query on bad text."""
    parsed = parse_timestamp(col, fmt, trim=False)
    return F.when(
        col.isNull() | parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit("unparseable timestamp: "), col)))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day of month and hour of a timestamp, as INT columns."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }


def weekday(ts: Column) -> Column:
    """Day of week, Monday 0 to Sunday 6."""
    return F.weekday(ts)


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number; 2011-01-01 falls in week 52 of 2010."""
    return F.weekofyear(ts)


def hour_start(ts: Column) -> Column:
    """The whole hour containing ``ts``, zone-free."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a DOUBLE, microseconds kept, zone-free."""
    iv = later - earlier
    return (
        F.extract(F.lit("DAY"), iv).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), iv).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), iv).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), iv).cast("double")
    )


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as a fraction, zone-free."""
    return seconds_between(later, earlier) / 3600.0
