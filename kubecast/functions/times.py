"""Time conversions between epoch milliseconds, zone-less timestamps and block names.

All timestamps produced here are ``timestamp_ntz`` holding UTC wall-clock time, so results do
not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# A dump file is named by its block's UTC range: 'YYYYmmdd HHMMSS-YYYYmmdd HHMMSS.json'.
BLOCK_NAME_PATTERN = r"^(\d{8}) (\d{6})-(\d{8}) (\d{6})\.json$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds -> UTC timestamp_ntz with millisecond precision."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH))


def ms_to_second(ms) -> Column:
    """Epoch milliseconds -> UTC timestamp_ntz truncated to the whole second."""
    return F.timestamp_add("SECOND", F.floor(_col(ms) / F.lit(1000)), F.expr(_EPOCH))


def ms_to_minute(ms) -> Column:
    """Epoch milliseconds -> UTC timestamp_ntz truncated to the whole minute."""
    return F.timestamp_add("MINUTE", F.floor(_col(ms) / F.lit(60000)), F.expr(_EPOCH))


def ms_to_hour(ms) -> Column:
    """Epoch milliseconds -> UTC timestamp_ntz truncated to the whole hour."""
    return F.timestamp_add("HOUR", F.floor(_col(ms) / F.lit(3600000)), F.expr(_EPOCH))


def timestamp_to_ms(ts) -> Column:
    """UTC timestamp_ntz -> epoch milliseconds (truncated)."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), _col(ts))


def seconds_between(earlier, later) -> Column:
    """Elapsed seconds between two timestamp_ntz values, as a double."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(1e6)


def parse_text_time(text) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (UTC) -> timestamp_ntz; NULL when the text is no valid time."""
    s = _col(text)
    ok = s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(ok, s.try_cast("timestamp_ntz"))


def format_text_time(ts) -> Column:
    """timestamp_ntz -> 'yyyy-MM-dd HH:mm:ss', fractions dropped.

    A zone-less timestamp's text form needs no time zone, unlike ``date_format``, which
    would go through the session zone (and its daylight-saving gaps).
    """
    return F.substring(_col(ts).cast("string"), 1, 19)


def format_ms_array(ms_array) -> Column:
    """array<epoch ms> -> array<'yyyy-MM-dd HH:mm:ss'>, milliseconds truncated, order kept."""
    return F.transform(_col(ms_array), lambda x: format_text_time(ms_to_second(x)))


def block_file_name(min_ms, max_ms) -> Column:
    """The dump file name of a block: its UTC range as 'YYYYmmdd HHMMSS-YYYYmmdd HHMMSS.json'."""
    def stamp(ms):
        return F.translate(format_text_time(ms_to_second(ms)), "-:", "")

    return F.concat(stamp(min_ms), F.lit("-"), stamp(max_ms), F.lit(".json"))


def _stamp_to_time(day: Column, clock: Column) -> Column:
    text = F.concat_ws(
        " ",
        F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2)),
        F.concat_ws(":", F.substring(clock, 1, 2), F.substring(clock, 3, 2), F.substring(clock, 5, 2)),
    )
    return parse_text_time(text)


def block_name_start(name) -> Column:
    """Start time encoded in a block file name; NULL when the name does not match."""
    n = _col(name)
    return _stamp_to_time(
        F.regexp_extract(n, BLOCK_NAME_PATTERN, 1), F.regexp_extract(n, BLOCK_NAME_PATTERN, 2)
    )


def block_name_end(name) -> Column:
    """End time encoded in a block file name; NULL when the name does not match."""
    n = _col(name)
    return _stamp_to_time(
        F.regexp_extract(n, BLOCK_NAME_PATTERN, 3), F.regexp_extract(n, BLOCK_NAME_PATTERN, 4)
    )


def utc_text_to_ms(text: str) -> int:
    """A literal 'yyyy-MM-dd HH:mm:ss' UTC time -> epoch milliseconds (a constant computed once in Python)."""
    from datetime import datetime, timezone

    dt = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1000
