"""Parsing of web server access log lines (combined log format).

A line is valid when, after trimming spaces and tabs at both ends, it reads::

    C I U [dd/Mon/yyyy:HH:MM:SS +hhmm] "M P V" S B<anything>

with single spaces, where C, I, U, P and V are non-blank tokens, M is ASCII
letters, S three digits and B digits or ``-``.  The referer and agent are the
next two complete double-quoted fields after B.

The whole line is matched by one JVM regular expression; the captured groups
are rewritten into a single separator-joined string by ``regexp_replace`` and
split once, so each line is scanned a fixed small number of times instead of
once per field.  Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import from_micros, micros

# English month abbreviations, in calendar order (January is month 1).
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LINE_PATTERN = (
    r"(?s)^(\S+) (\S+) (\S+) "
    r"\[(\d{2})/(" + "|".join(MONTHS) + r")/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] "
    r"\"([A-Za-z]+) (\S+) (\S+)\" (\d{3}) (\d+|-)"
    # The next two complete double-quoted fields (referer, agent), quotes captured.
    r"(?:[^\"]*(\"[^\"]*\")(?:[^\"]*(\"[^\"]*\"))?)?.*$"
)
_N_GROUPS = 19
_SEP = "\u0001"
_ESCAPE = "\u0002"

PARSED_COLUMNS = [
    "log_id",
    "server",
    "client",
    "user_name",
    "request_time",
    "method",
    "target",
    "path",
    "status",
    "bytes",
    "referer",
    "agent",
]


def trim_blanks(line: Column) -> Column:
    """Remove spaces and tabs at both ends."""
    return F.regexp_replace(line, r"^[ \t]+|[ \t]+\z", "")


def _dash_to_null(c: Column) -> Column:
    return F.when(c == "-", F.lit(None)).otherwise(c)


def _quoted_field(q: Column) -> Column:
    """Content of a captured ``"..."`` field; null when absent or ``-``."""
    inner = F.substring(q, F.lit(2), F.length(q) - 2)
    return F.when((F.length(q) >= 2) & (inner != "-"), inner)


def split_groups(line: Column) -> Column:
    """Captured groups of a raw line as an array of 19 strings; a single piece when it does not parse.

    One ``regexp_replace`` rewrites a matching line into its groups joined by
    a control character; a line that does not match comes back unchanged.
    """
    t = trim_blanks(line)
    # A separator that a line holds itself is escaped first, and restored in the fields.
    t = F.replace(F.replace(t, F.lit(_ESCAPE), F.lit(_ESCAPE + "e")), F.lit(_SEP), F.lit(_ESCAPE + "s"))
    joined = F.regexp_replace(t, LINE_PATTERN, _SEP.join(f"${i}" for i in range(1, _N_GROUPS + 1)))
    return F.split(joined, _SEP, _N_GROUPS + 1)


def fields_of_groups(g: Column) -> list[Column]:
    """``valid`` and the parsed columns, from the groups of :func:`split_groups`."""

    def grp(i: int) -> Column:
        return F.get(g, i - 1)

    def text(i: int) -> Column:
        return F.replace(F.replace(grp(i), F.lit(_ESCAPE + "s"), F.lit(_SEP)), F.lit(_ESCAPE + "e"), F.lit(_ESCAPE))

    matched = F.coalesce(F.size(g) == _N_GROUPS, F.lit(False))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), grp(5)).cast("int")
    local = F.try_make_timestamp_ntz(
        grp(6).cast("int"), month, grp(4).cast("int"), grp(7).cast("int"), grp(8).cast("int"), grp(9).cast("decimal(8,6)")
    )
    offset_min = (grp(11).cast("int") * 60 + grp(12).cast("int")) * F.when(grp(10) == "-", -1).otherwise(1)
    valid = matched & local.isNotNull()

    def v(c: Column) -> Column:
        return F.when(valid, c)

    target = text(14)
    return [
        valid.alias("valid"),
        v(text(1)).alias("client"),
        v(_dash_to_null(text(3))).alias("user_name"),
        v(F.timestamp_add("MINUTE", -offset_min, local)).alias("request_time"),
        v(F.upper(grp(13))).alias("method"),
        v(target).alias("target"),
        v(F.substring_index(target, "?", 1)).alias("path"),
        v(grp(16).cast("int")).alias("status"),
        v(F.when(grp(17) == "-", F.lit(None)).otherwise(grp(17).try_cast("bigint"))).alias("bytes"),
        v(_quoted_field(text(18))).alias("referer"),
        v(_quoted_field(text(19))).alias("agent"),
    ]


def parse_lines(log: DataFrame) -> DataFrame:
    """All rows of the log with a ``valid`` flag and the parsed columns (null when invalid).

    The regular expression runs once per line inside a one-row ``explode``:
    a filter on ``valid`` cannot be pushed below that generator, so the
    pattern is never evaluated a second time for the filter, and the
    per-field expressions that follow are cheap array lookups.
    """
    groups = log.select("log_id", "server", "received_at", "line", F.explode(F.array(split_groups(F.col("line")))).alias("_g"))
    return groups.select(
        "log_id", "server", "received_at", "line", *fields_of_groups(F.col("_g"))
    )


def valid_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Valid parsed lines, each ``log_id`` once.

    Redelivered copies are exact copies of the whole row, so deduplicating by
    ``log_id`` equals taking distinct ``(log_id, <columns>)`` rows.  Callers
    name the parsed columns they need; the distinct is then a hash
    aggregation over those narrow columns, combined map-side, and the raw
    line never crosses the shuffle.  Without ``columns`` all parsed columns
    are kept.
    """
    cols = list(columns) if columns else PARSED_COLUMNS[1:] + ["received_at"]
    if "log_id" in cols:
        cols.remove("log_id")
    return parse_lines(log).filter(F.col("valid")).select("log_id", *cols).distinct()


def invalid_lines(log: DataFrame) -> DataFrame:
    """Quarantine: ``log_id, server, line`` of each line that does not parse, once per log_id."""
    return (
        parse_lines(log)
        .filter(~F.col("valid"))
        .select("log_id", "server", "line")
        .distinct()
    )


def hour_start(ts: Column) -> Column:
    """A ``TIMESTAMP_NTZ`` truncated to its hour, by arithmetic on the wall-clock value.

    Unlike ``date_trunc``, which works on session-time-zone instants, this
    gives the same hour under any session time zone.
    """
    return from_micros(micros(ts) - F.pmod(micros(ts), F.lit(3_600_000_000)))


def url_of(target: Column) -> Column:
    """Request target before the first ``?``, as written."""
    return F.substring_index(target, "?", 1)
