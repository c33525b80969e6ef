"""Column expressions that take a raw sensor-log line apart.

A log line normally looks like this, with tabs between the fields::

    [2024-03-04 05:06:07]<TAB>ERROR<TAB>sensor[40000000012]:<TAB>(temperature<TAB>81.25, vibration<TAB>-40.50)

Every function here builds a native Spark ``Column``; nothing runs in Python
per row, so the whole parse stays inside one whole-stage-codegen projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace removed from both ends of a line or field: the characters
# for which str.isspace() is true (ASCII controls, space, NEL, no-break and
# typographic spaces, line/paragraph separators, ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regex character class body (Java regex syntax).
_WS_CLASS = (
    r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Bracketed event time at the start of a line: four-digit year, one- or
# two-digit month and day, each after '-' or '/', then optionally ' ' or 'T'
# and a one- or two-digit hour:minute:second, then ']'. No fraction, no zone.
TIMESTAMP_PATTERN = r"^\[([0-9]{4}(?:[-/][0-9]{1,2}){2}(?:[ T][0-9]{1,2}(?::[0-9]{1,2}){2})?)\]"

# First run of ASCII digits directly inside square brackets.
SENSOR_PATTERN = r"\[([0-9]+)\]"

# A reading token: decimal number with optional sign and exponent, or nan/inf.
NUMBER_PATTERN = (
    r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))$"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is kept.

    Lines and metrics are normally closed by brackets at both ends. That is seen at
    once, whereas trimming looks at every character.
    """
    opened = F.startswith(col, F.lit("[")) | F.startswith(col, F.lit("("))
    return F.when(opened & F.endswith(col, F.lit(")")), col).otherwise(F.trim(col, F.lit(WHITESPACE)))


def timestamp_text(stripped: Column) -> Column:
    """The timestamp in brackets at the start of the line, or '' when malformed."""
    return F.regexp_extract(stripped, TIMESTAMP_PATTERN, 1)


def timestamp_from_text(ts_text: Column) -> Column:
    """Event time from :func:`timestamp_text`.

    A missing time of day means midnight. Instants that do not exist (year 0,
    February 30, hour 24, minute or second 60) give null.
    """
    ts = F.replace(ts_text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")
    return F.when(~F.startswith(ts_text, F.lit("0000")), ts)


def extract_timestamp(stripped: Column) -> Column:
    """Event time of a stripped line, or null when absent or impossible."""
    return timestamp_from_text(timestamp_text(stripped))


def split_fields(stripped: Column) -> Column:
    """Split at the first three tabs: an array of at most four fields."""
    return F.split(stripped, "\t", 4)


def sensor_id_from_field(sensor_field: Column) -> Column:
    """First ``[digits]`` in the sensor field as bigint; null if none or too big."""
    return F.nullif(F.regexp_extract(sensor_field, SENSOR_PATTERN, 1), F.lit("")).try_cast("bigint")


def unwrap_metrics(text: Column) -> Column:
    """Drop the outer parentheses of a stripped metrics field only when both exist."""
    wrapped = F.startswith(text, F.lit("(")) & F.endswith(text, F.lit(")"))
    return F.when(wrapped, F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(text)


def last_token(text: Column) -> Column:
    """Last whitespace-separated token, or null when there is none.

    Readings normally follow a tab: what comes after the last one is the token if
    it is all visible ASCII. For any other text, the greedy start of the pattern
    runs to the end of the trimmed text and back to its last whitespace: linear in
    the text length, with the pattern compiled once (splitting on a whitespace
    class would compile a pattern per row).
    """
    tail = F.substring_index(text, "\t", -1)
    token = F.regexp_extract(strip_ws(text), "(?s)^(?:.*[" + _WS_CLASS + "])?(.*)$", 1)
    return F.when(tail.rlike(r"^[!-~]+\z"), tail).otherwise(F.nullif(token, F.lit("")))


def parse_number(token: Column) -> Column:
    """Parse a reading token to double; null unless it is a decimal number,
    nan or inf (with optional sign)."""
    # the cast knows every such token but a nan with a sign
    return F.when(token.rlike(NUMBER_PATTERN), F.coalesce(token.try_cast("double"), F.lit(float("nan"))))


def fits_float(value: Column) -> Column:
    """True when a double survives narrowing to a 4-byte float.

    NaN and infinities are kept as they are; a finite value that would
    overflow to infinity does not fit.
    """
    inf = F.lit(float("inf"))
    finite = ~F.isnan(value) & (F.abs(value) < inf)
    return ~finite | (F.abs(value.cast("float")) < inf)


def event_id(ts: Column, sensor_id: Column) -> Column:
    """Natural event key: ``yyyy-MM-ddTHH:mm:ss_<sensor_id>``.

    Event times have no zone. Formatting functions would read them in the
    session's zone and move those that a clock change skips; a cast does not.
    """
    return F.concat(F.replace(ts.cast("string"), F.lit(" "), F.lit("T")), F.lit("_"), sensor_id.cast("string"))


def is_event_id(key: Column) -> Column:
    """Whether a text has the form of the keys that :func:`event_id` makes of log lines."""
    return key.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}_(?:0|[1-9][0-9]*)\z")


def time_from_id(key: Column) -> Column:
    """Event time in a key that :func:`event_id` made; null if there is no such time."""
    return F.replace(F.substring_index(key, "_", 1), F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz")


def sensor_from_id(key: Column) -> Column:
    """Sensor number in a key that :func:`event_id` made; null if it is too big."""
    return F.substring_index(key, "_", -1).try_cast("bigint")
