"""Column expressions for web server access-log lines.

A line is valid when the whole of it follows the common/combined log layout::

    ip ident user [time] "method resource protocol" status size<anything>

with single spaces between the parts.  ``ip``, ``ident``, ``user``,
``method``, ``resource`` and ``protocol`` are runs of characters other than
the six ASCII white-space characters (space, tab, LF, VT, FF, CR); the time
is one or more characters other than ``]``; the status is exactly three ASCII
digits; the size is the longest run of ASCII digits at that place, or else a
single ``-``.  Whatever follows the size (referrer and agent in the combined
format, or stray characters such as ``abc`` in ``12abc``) is accepted as long
as it holds no line terminator (CR, LF, U+0085, U+2028, U+2029).

Parsing costs one regular-expression pass per line: ``regexp_replace``
rewrites the line into a tab-joined record of its six fields (an empty record
when the line is outside the grammar), which is then split.  Extracting each
field with its own ``regexp_extract`` would run the pattern once per column.
Everything stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of the log grammar: space, tab, LF, VT, FF, CR.
_WS = " \\t\\n\\x0B\\f\\r"
_TOKEN = f"[^{_WS}]+"
# Characters allowed after the size: anything but a line terminator.  Java's
# "." without flags excludes exactly CR, LF, U+0085, U+2028 and U+2029, and it
# runs far faster than the equivalent negated class.
_TAIL = ".*"

# Java regular expression for a whole valid line, with six capture groups:
# 1 ip, 2 time, 3 method, 4 resource, 5 status, 6 size.
LOG_LINE_PATTERN = (
    f"\\A({_TOKEN}) {_TOKEN} {_TOKEN} \\[([^\\]]+)\\] "
    f'"({_TOKEN}) ({_TOKEN}) {_TOKEN}" ([0-9]{{3}}) ([0-9]+|-){_TAIL}\\z'
)

# The grammar up to and including the size, without captures; what follows
# is the optional combined-format tail: "referrer" "agent".
_UP_TO_SIZE = (
    f"\\A{_TOKEN} {_TOKEN} {_TOKEN} \\[[^\\]]+\\] "
    f'"{_TOKEN} {_TOKEN} {_TOKEN}" [0-9]{{3}} (?:[0-9]+|-)'
)
REFERRER_PATTERN = _UP_TO_SIZE + ' "([^"]*)"'
AGENT_PATTERN = _UP_TO_SIZE + ' "[^"]*" "([^"]*)"'
# Some servers add the time taken, in whole microseconds, after the size or the
# last quoted text.
TIME_TAKEN_PATTERN = _UP_TO_SIZE + '(?:.*")? ([0-9]{1,12})\\z'

# The same grammar, falling back to swallowing the whole line, so that one
# regexp_replace turns every line into a six-field record.  The time goes
# last because it is the only field that may itself contain a tab.
_RECORD_PATTERN = f"\\A(?:{LOG_LINE_PATTERN[2:]}|[\\s\\S]*)"
_RECORD_TEMPLATE = "$1\t$3\t$4\t$5\t$6\t$2"

# Request times are written like 10/Oct/2000:13:55:36 -0700.
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
DATE_TIME_PATTERN = (
    f"\\A[0-9]{{2}}/(?:{_MONTHS})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}\\z"
)

# Output columns of a parsed request, in order, with their SQL types.
REQUEST_FIELDS = [
    ("ip", "string"),
    ("date_time", "string"),
    ("method", "string"),
    ("resource", "string"),
    ("status", "int"),
    ("response_size", "bigint"),
]


def is_valid_line(value: Column) -> Column:
    """True when the whole line follows the access-log grammar."""
    return value.rlike(LOG_LINE_PATTERN)


def parsed_record(value: Column) -> Column:
    """Array of the six raw fields [ip, method, resource, status, size, time].

    Every element is the empty string when the line is outside the grammar.
    """
    return F.split(F.regexp_replace(value, _RECORD_PATTERN, _RECORD_TEMPLATE), "\t", 6)


def record_is_valid(record: Column) -> Column:
    """True for records of valid lines (a valid line always has an ip)."""
    return F.get(record, 0) != F.lit("")


def response_size(size_text: Column) -> Column:
    """Size field to BIGINT: '-' is 0, digits beyond BIGINT become NULL."""
    return F.when(size_text == F.lit("-"), F.lit(0).cast("bigint")).otherwise(
        size_text.try_cast("bigint")
    )


def request_columns(record: Column) -> list[Column]:
    """Typed request columns taken from a record built by ``parsed_record``."""
    return [
        F.get(record, 0).alias("ip"),
        F.get(record, 5).alias("date_time"),
        F.get(record, 1).alias("method"),
        F.get(record, 2).alias("resource"),
        F.get(record, 3).try_cast("int").alias("status"),
        response_size(F.get(record, 4)).alias("response_size"),
    ]


DATE_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def request_time(date_time: Column) -> Column:
    """The request instant of a log time, or NULL unless it is exactly
    ``dd/MMM/yyyy:HH:mm:ss +hhmm`` with an English month abbreviation (case as
    written) and a real date and time.

    The layout check comes first because Spark's formatter accepts month
    names in any case; the formatter then rejects impossible dates, times and
    offsets.
    """
    return F.when(
        date_time.rlike(DATE_TIME_PATTERN),
        F.try_to_timestamp(date_time, F.lit(DATE_TIME_FORMAT)),
    )


def is_error(status: Column) -> Column:
    """HTTP status of 400 or more."""
    return status >= F.lit(400)


def resource_path(resource: Column) -> Column:
    """The resource without its query string (everything from the first '?')."""
    return F.substring_index(resource, "?", 1)


def site_section(resource: Column) -> Column:
    """First path segment of a resource: '/products/x?a' gives '/products'.

    Resources that do not start with '/' fall in the section '(other)'.
    """
    path = resource_path(resource)
    first = F.substring_index(F.substring(path, 2, 1 << 30), "/", 1)
    return F.when(path.startswith("/"), F.concat(F.lit("/"), first)).otherwise(F.lit("(other)"))


def status_class(status: Column) -> Column:
    """'2xx', '4xx', ... from a three-digit status (99 gives '0xx')."""
    return F.concat(F.floor(status / F.lit(100)).cast("string"), F.lit("xx"))


def referrer(value: Column) -> Column:
    """The quoted text right after the size (combined format), else ''."""
    return F.regexp_extract(value, REFERRER_PATTERN, 1)


def user_agent(value: Column) -> Column:
    """The second quoted text after the size (combined format), else ''."""
    return F.regexp_extract(value, AGENT_PATTERN, 1)


def time_taken(value: Column) -> Column:
    """Microseconds at the end of the line as BIGINT, or NULL without them."""
    return F.regexp_extract(value, TIME_TAKEN_PATTERN, 1).try_cast("bigint")


def referrer_path(ref: Column) -> Column:
    """Path of an http(s) referrer URL: from the first '/' after the host
    ('/' when there is none), without its query string."""
    path = F.regexp_extract(ref, "\\Ahttps?://[^/]*(/.*)?\\z", 1)
    return resource_path(F.when(path == F.lit(""), F.lit("/")).otherwise(path))


def is_web_referrer(ref: Column) -> Column:
    return ref.startswith("http://") | ref.startswith("https://")
