"""Column expressions that parse log lines.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation, never enter a Python worker, and behave the same with ANSI
mode on or off and in any session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from weblens.functions import patterns

PARSED_COLUMNS = ("host", "timestamp", "method", "endpoint", "protocol", "status", "content_size")
CLEAN_COLUMNS = ("host", "method", "endpoint", "protocol", "status", "content_size", "time")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract(value: Column | str, pattern: str, group: int = 1) -> Column:
    """Group of the first match of ``pattern``; ``''`` when there is none."""
    return F.regexp_extract(_col(value), pattern, group)


def to_int_or_null(text: Column, type_name: str) -> Column:
    """Cast digits to a number, giving NULL for '' or an overflow instead of failing."""
    return text.try_cast(type_name)


def extract_host(value: Column | str = "value") -> Column:
    """First token of the line; '' when the line has no whitespace after it."""
    return extract(value, patterns.HOST)


def extract_timestamp(value: Column | str = "value") -> Column:
    """Bracketed time text with its offset, such as ``01/Mar/2026:10:00:00 -0500``."""
    return extract(value, patterns.TIMESTAMP_LINEAR)


def request_text(value: Column | str = "value") -> Column:
    """The quoted request before the status, '' when there is none."""
    return extract(value, patterns.REQUEST_FROM_FIRST_QUOTE)


def has_request(value: Column | str = "value") -> Column:
    """Whether the line has a quoted request followed by a status (even an empty one)."""
    return _col(value).rlike(patterns.REQUEST_FROM_FIRST_QUOTE)


def _rtrim_blanks(text: Column) -> Column:
    return F.rtrim(text, F.lit(patterns.WHITESPACE))


def split_request(request: Column) -> tuple[Column, Column, Column]:
    """Method, endpoint and protocol of a request text; all '' when it does not split.

    The method is the first token; the endpoint runs from the next non-blank
    to the end without trailing blanks, except that a last token starting
    with ``HTTP/`` (and longer than that) after a blank is the protocol.
    """
    method = extract(request, patterns.REQUEST_METHOD)
    rest = _rtrim_blanks(extract(request, patterns.REQUEST_REST))
    last = F.reverse(extract(F.reverse(rest), patterns.FIRST_TOKEN))
    has_protocol = last.startswith("HTTP/") & (F.length(last) > 5) & (F.length(rest) > F.length(last))
    endpoint = F.when(
        has_protocol, _rtrim_blanks(rest.substr(F.lit(1), F.length(rest) - F.length(last)))
    ).otherwise(rest)
    protocol = F.when(has_protocol, last).otherwise(F.lit(""))
    return method, endpoint, protocol


def extract_request(value: Column | str = "value") -> tuple[Column, Column, Column]:
    """Method, endpoint and protocol of the request; all '' when it does not split."""
    return split_request(request_text(value))


def extract_status(value: Column | str = "value") -> Column:
    """The three-digit status after the request, as INT; NULL when absent."""
    return to_int_or_null(extract(value, patterns.STATUS), "int")


def extract_content_size(value: Column | str = "value") -> Column:
    """The response size after the status, as BIGINT; NULL for '-' or when absent."""
    return to_int_or_null(extract(value, patterns.CONTENT_SIZE), "bigint")


def has_referrer_agent(value: Column | str = "value") -> Column:
    """Whether the line carries the Combined Log Format referrer and agent."""
    return _col(value).rlike(patterns.REFERRER_AGENT)


def extract_referrer(value: Column | str = "value") -> Column:
    """The quoted referrer of a Combined Log Format line; '' otherwise."""
    return extract(value, patterns.REFERRER_AGENT, 1)


def extract_agent(value: Column | str = "value") -> Column:
    """The quoted user agent of a Combined Log Format line; '' otherwise."""
    return extract(value, patterns.REFERRER_AGENT, 2)


def parsed_fields(value: Column | str = "value") -> list[Column]:
    """The seven parsed fields of a raw line, as named columns."""
    method, endpoint, protocol = extract_request(value)
    return [
        extract_host(value).alias("host"),
        extract_timestamp(value).alias("timestamp"),
        method.alias("method"),
        endpoint.alias("endpoint"),
        protocol.alias("protocol"),
        extract_status(value).alias("status"),
        extract_content_size(value).alias("content_size"),
    ]


def month_map(months: Mapping[str, int]) -> Column:
    """A literal map from month abbreviation to month number."""
    items: list[Column] = []
    for abbr, number in months.items():
        items += [F.lit(abbr), F.lit(int(number))]
    return F.create_map(*items)


def clock_text(timestamp: Column) -> Column:
    """The wall-clock text before the blank of the time text."""
    return F.substring_index(timestamp, " ", 1)


def clock_part(timestamp: Column, pos: int, length: int) -> Column:
    """A fixed-position field of dd/Mon/yyyy:HH:mm:ss (positions are characters, 1-based)."""
    return F.substring(clock_text(timestamp), pos, length)


def wall_clock_time(timestamp: Column, month: Column) -> Column:
    """Wall-clock time of the time text, as TIMESTAMP_NTZ, with the offset ignored.

    ``month`` is the month number found for the month text (NULL when unknown).
    The clock text must be exactly dd/Mon/yyyy:HH:mm:ss with hour 00-23 and
    minute and second 00-59, and name a real date; anything else gives NULL.
    One pattern test checks the shape, then the fields are read at fixed
    positions.
    """
    well_formed = clock_text(timestamp).rlike(patterns.CLOCK)
    day = clock_part(timestamp, 1, 2).try_cast("int")
    year = clock_part(timestamp, 8, 4).try_cast("int")
    hour = clock_part(timestamp, 13, 2).try_cast("int")
    minute = clock_part(timestamp, 16, 2).try_cast("int")
    second = clock_part(timestamp, 19, 2).try_cast("int")
    in_range = well_formed & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        in_range,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def month_text(timestamp: Column) -> Column:
    return clock_part(timestamp, 4, 3)


def parse_time(timestamp: Column | str, months: Mapping[str, int]) -> Column:
    """Wall-clock time of the time text using an inlined month lookup."""
    ts = _col(timestamp)
    return wall_clock_time(ts, F.try_element_at(month_map(months), month_text(ts)))


def offset_seconds(timestamp: Column | str) -> Column:
    """UTC offset of the time text in seconds east of UTC; NULL without one.

    One pattern test, then the sign, hours and minutes at fixed positions
    from the end.
    """
    ts = _col(timestamp)
    hours = F.substring(ts, -4, 2).try_cast("int")
    minutes = F.substring(ts, -2, 2).try_cast("int")
    magnitude = hours * 3600 + minutes * 60
    sign = F.substring(ts, -5, 1)
    return F.when(ts.rlike(patterns.OFFSET), F.when(sign == "+", magnitude).otherwise(-magnitude))


def wall_clock_epoch_seconds(time: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time, read as a UTC clock.

    ``unix_timestamp`` reads a TIMESTAMP_NTZ as a UTC clock; a timestamp
    difference would go through the session time zone and move wall-clock
    times that fall in that zone's daylight-saving gap by an hour.
    """
    return F.unix_timestamp(_col(time))


def hour_start(time: Column | str = "time") -> Column:
    """The wall-clock hour a time falls in, as TIMESTAMP_NTZ (built from its fields, in no time zone)."""
    t = _col(time)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def event_epoch_seconds(time: Column | str, timestamp: Column | str) -> Column:
    """The instant of a request: its wall clock read as UTC, minus the offset."""
    return wall_clock_epoch_seconds(time) - offset_seconds(timestamp)


def instant_epoch_seconds(instant: Column | str) -> Column:
    """Exact seconds since the epoch of a TIMESTAMP instant, with fractions."""
    return F.unix_micros(_col(instant)) / F.lit(1_000_000.0)


def dotted_host(host: Column | str = "host") -> Column:
    """The host if it has a dotted form, otherwise ''.

    Dotted: no blanks, and a dot with at least one character before it and
    at least two after it (a substring search, linear in the host's length).
    """
    h = _col(host)
    inner = h.substr(F.lit(2), F.length(h) - 3)
    dotted = (F.length(h) >= 4) & ~h.rlike(r"\s") & (F.instr(inner, ".") > 0)
    return F.when(dotted, h).otherwise(F.lit(""))


def calendar_date(time: Column | str = "time") -> Column:
    return F.to_date(_col(time))


def day_of_month(time: Column | str = "time") -> Column:
    return F.dayofmonth(_col(time))


def hour_of_day(time: Column | str = "time") -> Column:
    return F.hour(_col(time))
