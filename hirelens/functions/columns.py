"""Column-level helpers.

Everything here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text spellings of a true flag accepted by the loose parsers.
LOOSE_TRUE = ("True", "true", "1")

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c) -> Column:
    """NULL or the empty string."""
    c = _col(c)
    return c.isNull() | (c == "")


def nonblank(c) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != "")


def nullif_blank(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def flag_loose(c) -> Column:
    """'True', 'true' or '1' is TRUE; anything else, NULL included, FALSE."""
    return F.coalesce(_col(c).isin(*LOOSE_TRUE), F.lit(False))


def flag_three_way(c) -> Column:
    """'True' is TRUE, 'False' is FALSE, anything else NULL."""
    c = _col(c)
    return F.when(c == "True", True).when(c == "False", False)


def flag_true_or_null(c) -> Column:
    """A loose true is TRUE; anything else NULL (never FALSE)."""
    return F.when(_col(c).isin(*LOOSE_TRUE), True)


def flag_strict(c) -> Column:
    """Exactly 'True' is TRUE; anything else FALSE."""
    return F.coalesce(_col(c) == "True", F.lit(False))


def utc_ts(c) -> Column:
    """ISO-8601 text to a timestamp; text that does not parse gives NULL.

    The exports always carry a ``Z`` offset, so the instant does not depend
    on the session time zone.
    """
    return _col(c).try_cast("timestamp")


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_of_text(c) -> Column:
    return utc_day(utc_ts(c))


def month_label(day) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def month_short_label(day) -> Column:
    """Short month label of a date for charts, such as 'Jan 25'."""
    return F.date_format(_col(day), "MMM yy")


def day_diff(end, start) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def trim_space(c) -> Column:
    """Trim white space at both ends, no-break and other Unicode spaces included."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def round_half_even(c) -> Column:
    """Round to an integer, halves to even."""
    return F.bround(_col(c), 0).cast("int")


def half_up_ratio(num, den, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, exact for counts.

    Uses integer arithmetic, so 1.005 style halves are not lost to binary
    floating point.  NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    num, den = _col(num).cast("long"), _col(den).cast("long")
    scaled = F.floor((F.lit(2 * scale) * num + den) / (F.lit(2) * den))
    return F.when(den != 0, scaled / F.lit(scale))


def spread_key(key, tiebreak) -> Column:
    """Join key that sends NULL keys to different partitions.

    A left join on a key that is often NULL would put every NULL row into
    one shuffle partition.  NULL keys never match anyway, so they get a
    unique stand-in; the caller also adds ``key IS NOT NULL`` to the join
    condition so a stand-in can never produce a match.
    """
    key, tiebreak = _col(key), _col(tiebreak)
    return F.coalesce(key, F.concat(F.lit("\u0000"), tiebreak.cast("string")))
