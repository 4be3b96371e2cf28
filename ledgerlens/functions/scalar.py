"""Column expressions shared by the ledger, block and graph jobs.

Every function returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from ledgerlens.schemas import MONEY, NA

# Value band bounds in BTC, ascending, spelled as the band labels show them.
VALUE_BAND_BOUNDS = (
    "0.00001", "0.000055", "0.0001", "0.00055", "0.001", "0.0055", "0.01", "0.055",
    "0.1", "0.55", "1", "250", "500", "750", "1000", "2500", "5000", "7500", "10000",
)

# Start of the eighteen-hour reporting window (2018-10-23 18:00 UTC) and its length.
HOUR_WINDOW_START = 1540317600
HOUR_WINDOW_BINS = 18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_minute(t) -> Column:
    """Epoch seconds rounded down to a multiple of 60, toward minus infinity."""
    t = _col(t)
    return t - F.pmod(t, F.lit(60))


def value_band(value, bounds=VALUE_BAND_BOUNDS) -> Column:
    """Label of the band holding ``value``; each band includes its lower bound.

    Values below the first bound (zero and negatives included) fall in the
    first band, values at or above the last bound in the last.  Null stays null.
    """
    v = _col(value)
    expr = F.when(v < F.lit(Decimal(bounds[0])), F.lit(f"value < {bounds[0]}"))
    for low, high in zip(bounds, bounds[1:]):
        expr = expr.when(v < F.lit(Decimal(high)), F.lit(f"{low} <= value < {high}"))
    return expr.when(v >= F.lit(Decimal(bounds[-1])), F.lit(f"value >= {bounds[-1]}"))


def hour_start(t, start: int = HOUR_WINDOW_START) -> Column:
    """Start of the whole hour (aligned on ``start``) that contains ``t``."""
    t = _col(t)
    return t - F.pmod(t - F.lit(start), F.lit(3600))


def hour_label(hs) -> Column:
    """Label ``MM/dd/yyyy HHmm-HHmm`` (UTC) of the hour starting at ``hs``.

    Built from epoch arithmetic and a ``date`` value, so the label does not
    depend on the session time zone.
    """
    hs = _col(hs)
    day = ((hs - F.pmod(hs, F.lit(86400))) / F.lit(86400)).cast("int")
    hour = (F.pmod(hs, F.lit(86400)) / F.lit(3600)).cast("int")
    return F.concat(
        F.date_format(F.date_from_unix_date(day), "MM/dd/yyyy"), F.lit(" "),
        F.lpad(hour.cast("string"), 2, "0"), F.lit("00-"),
        F.lpad(F.pmod(hour + 1, F.lit(24)).cast("string"), 2, "0"), F.lit("00"))


def hour_band(t, start: int = HOUR_WINDOW_START, bins: int = HOUR_WINDOW_BINS,
              clamp: bool = True) -> Column:
    """Hour label of ``t`` within the reporting window.

    With ``clamp`` (the default) times before the window fall in its first hour
    and times after it in its last; without it every time gets its own hour.
    """
    hs = hour_start(t, start)
    if clamp:
        hs = F.least(F.greatest(hs, F.lit(start)), F.lit(start + 3600 * (bins - 1)))
    return hour_label(hs)


def utc_day(t) -> Column:
    """UTC calendar date of epoch seconds ``t``, independent of the session zone."""
    t = _col(t)
    return F.date_from_unix_date(((t - F.pmod(t, F.lit(86400))) / F.lit(86400)).cast("int"))


def parse_amount(text) -> Column:
    """Exact amount from plain or scientific notation text; null when unreadable."""
    return F.trim(_col(text).cast("string")).try_cast(MONEY)


def leading_zeros(s) -> Column:
    """Number of '0' characters at the start of a hex string."""
    return F.length(F.regexp_extract(_col(s), r"^0*", 0))


def round_score(c, digits: int = 5) -> Column:
    """Round half away from zero to ``digits`` places, for use as a group key."""
    return F.round(_col(c), digits)


def is_one_json_object(text: str) -> Column:
    """Whether the whole of ``text`` is one JSON object; false when it is cut short,
    or other text or a second object follows it.  Null text gives false."""
    # Spark's JSON functions stop reading when the first value is closed.  Inside an array
    # and inside an object, text that follows can't close both.
    in_array = F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), F.col(text), F.lit("}")))) == 1
    return F.coalesce(in_array & in_object & F.json_object_keys(text).isNotNull(), F.lit(False))


def first_address(addresses) -> Column:
    """First entry of an address list; 'n/a' when the list is null or empty."""
    return F.coalesce(F.get(_col(addresses), 0), F.lit(NA))


def html_unescape(text) -> Column:
    """Decode the entities &quot; &lt; &gt; and &amp; (the last one last)."""
    c = _col(text)
    for entity, char in (("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def url_method(url) -> Column:
    """The path segment right after ``/api/`` in an explorer URL."""
    return F.regexp_extract(_col(url), r"/api/([^/?#]+)", 1)


def url_last_segment(url) -> Column:
    """The last non-empty path segment of a URL."""
    return F.regexp_extract(_col(url), r"/([^/?#]+)/?(?:[?#].*)?$", 1)


def significant(c, digits: int = 9) -> Column:
    """A double rounded to ``digits`` significant digits, for tie-aware sorting."""
    return F.format_string(f"%.{digits - 1}e", _col(c)).cast("double")
