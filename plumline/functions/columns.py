"""Column expressions shared by the jobs.

All of these are native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.  Landed numbers are text, and ANSI mode
is on, so every conversion goes through a ``try_`` form and bad text becomes
NULL (or 0 where a job says so) instead of failing the job.

Arguments are SQL expression text (a column name such as ``body.emails_sent``
is one).  Helpers that callers also feed computed columns accept a
:class:`Column` too.  Text arguments are composed into one SQL expression,
which costs a single call into the JVM however large the expression is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrSql = Column | str


def _expr(template: str, *args: str) -> Column:
    """Fill ``template`` ({0}, {1}, ...) with parenthesised SQL arguments; parse once."""
    return F.expr(template.format(*[f"({a})" for a in args]))


def _all_sql(*args: ColumnOrSql) -> bool:
    return all(isinstance(a, str) for a in args)


def _col(c: ColumnOrSql) -> Column:
    return F.expr(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- numbers

# Decimal text with an optional exponent; Spark's own cast also reads 12d and 0x10p0.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NUMBER = (f"CASE WHEN {{0}} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({{0}} AS DOUBLE) END")
_COUNT = "coalesce(try_cast({0} AS BIGINT), try_cast(" + _NUMBER + " AS BIGINT)"


def number_or_null(c: ColumnOrSql) -> Column:
    """Text read as a double; NULL when NULL, empty, NaN or unreadable."""
    if _all_sql(c):
        return _expr(_NUMBER, c)
    return F.when(c.cast("string").rlike(NUMBER_PATTERN), c.try_cast("double"))


def count_or_zero(c: ColumnOrSql) -> Column:
    """Text read as a count: a number truncated toward zero, else 0.

    ``12`` is 12, ``12.7`` is 12, ``-12.7`` is -12, ``1e3`` is 1000; NULL,
    empty, ``NaN`` or unreadable text is 0.  Whole numbers are read directly
    so large counts keep their precision.
    """
    if _all_sql(c):
        return _expr(_COUNT + ", CAST(0 AS BIGINT))", c)
    return F.coalesce(c.try_cast("bigint"), number_or_null(c).try_cast("bigint"),
                      F.lit(0).cast("bigint"))


def count_or_null(c: ColumnOrSql) -> Column:
    """Like :func:`count_or_zero` but unreadable text stays NULL."""
    if _all_sql(c):
        return _expr(_COUNT + ")", c)
    return F.coalesce(c.try_cast("bigint"), number_or_null(c).try_cast("bigint"))


def whole_number(c: ColumnOrSql) -> Column:
    """Text read as a whole number; NULL when absent or not a whole number."""
    if _all_sql(c):
        return _expr("try_cast(trim({0}) AS BIGINT)", c)
    return F.trim(c).try_cast("bigint")


def _round_sql(x: str, places: int) -> str:
    scale = f"{float(10 ** places)!r}D"
    return f"(rint(({x}) * {scale}) / {scale})"


def round_half_even(x: ColumnOrSql, places: int) -> Column:
    """Round a double to fixed places, ties to even on the scaled double.

    ``rint(x * 10^k) / 10^k`` rounds exactly as pandas' ``round`` does on
    doubles; Spark's ``round`` (half up) and ``bround`` (on the decimal
    expansion) disagree with it on values such as 0.125 or 1.005.
    """
    if _all_sql(x):
        return F.expr(_round_sql(x, places))
    s = float(10 ** places)
    return F.rint(x * F.lit(s)) / F.lit(s)


def count_hours(minutes: str) -> Column:
    """Minutes text read as a count, in hours rounded half-to-even to 2 places."""
    count = _COUNT.format(f"({minutes})") + ", CAST(0 AS BIGINT))"
    return F.expr(_round_sql(f"CAST({count} AS DOUBLE) / 60.0D", 2))


def number_rounded(c: str, places: int, default: float | None = None) -> Column:
    """Text as a double rounded half-to-even; unreadable is ``default`` (or NULL)."""
    value = _NUMBER.format(f"({c})")
    if default is not None:
        value = f"coalesce({value}, {float(default)!r}D)"
    return F.expr(_round_sql(value, places))


def retention_fraction(c: str) -> Column:
    """Average view percentage to a fraction: kept when at most 1, else divided by 100.

    Rounded half-to-even to 4 places; NULL, empty or unreadable text is NULL.
    """
    x = _NUMBER.format(f"({c})")
    return F.expr(_round_sql(f"CASE WHEN {x} <= 1.0D THEN {x} ELSE {x} / 100.0D END", 4))


def safe_ratio(num: ColumnOrSql, den: ColumnOrSql) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0 or less."""
    if _all_sql(num, den):
        return _expr("CASE WHEN CAST({1} AS DOUBLE) > 0 THEN CAST({0} AS DOUBLE) "
                     "/ CAST({1} AS DOUBLE) END", num, den)
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d > 0, n / d)


def nonzero_ratio(num: ColumnOrSql, den: ColumnOrSql) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    if _all_sql(num, den):
        return _expr("CASE WHEN CAST({1} AS DOUBLE) != 0 THEN CAST({0} AS DOUBLE) "
                     "/ CAST({1} AS DOUBLE) END", num, den)
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d)


# ---------------------------------------------------------------- durations and buckets

# ISO-8601 duration of the exact form P[nD][T[nH][nM][nS]], whole numbers, upper case.
DURATION_PATTERN = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$"


def _sql_pattern(p: str) -> str:
    """A regex as SQL string-literal text (backslashes doubled)."""
    return p.replace("\\", "\\\\")


def _template_pattern(p: str) -> str:
    """A regex as SQL literal text inside an :func:`_expr` template (braces doubled)."""
    return _sql_pattern(p).replace("{", "{{").replace("}", "}}")


def duration_seconds(c: str) -> Column:
    """ISO-8601 duration text to whole seconds, as an int.

    ``PT4M13S`` is 253; ``P``, ``PT`` and ``P0D`` are 0.  Weeks, fractions,
    lower case, empty text, NULL and durations beyond an int give NULL.
    """
    pat = _sql_pattern(DURATION_PATTERN)

    def part(i: int) -> str:
        text = f"regexp_extract(({c}), '{pat}', {i})"
        return f"CASE WHEN {text} = '' THEN 0L ELSE try_cast({text} AS BIGINT) END"

    total = part(4)
    for i, seconds in ((3, 60), (2, 3600), (1, 86400)):
        total = f"try_add({total}, try_multiply({part(i)}, {seconds}L))"
    return F.expr(f"CASE WHEN ({c}) RLIKE '{pat}' THEN try_cast({total} AS INT) END")


# Video length buckets: up to 59 s is short, up to 600 s is medium, longer is long.
SHORT_MAX_SECONDS = 59
MEDIUM_MAX_SECONDS = 600


def length_bucket(seconds: str) -> Column:
    """Duration in seconds to 'short', 'medium' or 'long'; NULL stays NULL."""
    return _expr(f"CASE WHEN {{0}} IS NULL THEN CAST(NULL AS STRING) "
                 f"WHEN {{0}} <= {SHORT_MAX_SECONDS} THEN 'short' "
                 f"WHEN {{0}} <= {MEDIUM_MAX_SECONDS} THEN 'medium' ELSE 'long' END", seconds)


# ---------------------------------------------------------------- dates and times

_KEY_DATE = ("make_date(CAST({0} DIV 10000 AS INT), CAST(({0} DIV 100) % 100 AS INT), "
             "CAST({0} % 100 AS INT))")
_DATE_KEY = "CAST(year({0}) * 10000 + month({0}) * 100 + day({0}) AS INT)"


def date_key(d: ColumnOrSql) -> Column:
    """A date as a YYYYMMDD integer."""
    if _all_sql(d):
        return _expr(_DATE_KEY, d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_date(k: str) -> Column:
    """A YYYYMMDD key back to a date."""
    return _expr(_KEY_DATE, k)


def week_start_key(date_id: str) -> Column:
    """YYYYMMDD key of the Monday on or before the day that a YYYYMMDD key names."""
    day = _KEY_DATE.format(f"({date_id})")
    return F.expr(_DATE_KEY.format(f"date_sub({day}, weekday({day}))"))


# ISO-8601 instant text: date, time, optional seconds and fraction, optional Z or +hh:mm offset.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
MONTH_PATTERN = r"^\d{4}-\d{2}$"


def parse_instant(c: str) -> Column:
    """ISO-8601 text with ``Z``, an offset or no offset (read as UTC) to a timestamp.

    The shape is checked first because Spark's own parser also accepts
    partial text such as a bare year.  Text without seconds is given ``:00``,
    which that parser asks for before an offset.  Empty or bad text gives NULL.
    """
    return _expr(f"CASE WHEN {{0}} RLIKE '{_template_pattern(INSTANT_PATTERN)}' "
                 f"THEN try_cast(CASE WHEN substring({{0}}, 17, 1) = ':' THEN {{0}} "
                 f"ELSE concat(substring({{0}}, 1, 16), ':00', substring({{0}}, 17)) END "
                 f"AS TIMESTAMP) END", c)


def strict_date(c: str) -> Column:
    """YYYY-MM-DD text to a date; anything else (or an impossible day) is NULL."""
    return _expr(f"CASE WHEN {{0}} RLIKE '{_template_pattern(DATE_PATTERN)}' "
                 f"THEN try_cast({{0}} AS DATE) END", c)


def date_prefix(c: str) -> Column:
    """The first 10 characters of timestamp text as a date (no zone shift)."""
    return strict_date(f"substring({c}, 1, 10)")


def month_label_start(c: str) -> Column:
    """A ``YYYY-MM`` label to the first day of that month; other text is NULL."""
    return _expr(f"CASE WHEN {{0}} RLIKE '{_template_pattern(MONTH_PATTERN)}' "
                 f"THEN try_cast(concat({{0}}, '-01') AS DATE) END", c)


def month_start(d: ColumnOrSql) -> Column:
    """First day of the month of a date."""
    return _expr("trunc({0}, 'MM')", d) if _all_sql(d) else F.trunc(d, "month")


def week_start(d: ColumnOrSql) -> Column:
    """The Monday on or before a date."""
    if _all_sql(d):
        return _expr("date_sub({0}, weekday({0}))", d)
    return F.date_sub(d, F.weekday(d))


# ---------------------------------------------------------------- text

def first_non_empty(a: str, b: str) -> Column:
    """``a`` unless it is NULL or empty text, else ``b`` as it is."""
    return _expr("coalesce(nullif({0}, ''), {1})", a, b)


def clip_title(c: str, limit: int = 200) -> Column:
    """NULL becomes empty text; keeps the first ``limit`` Unicode code points."""
    return _expr(f"substring(coalesce({{0}}, ''), 1, {int(limit)})", c)


def join_tags(c: str) -> Column:
    """A tag list joined with commas, in order; NULL for a NULL or empty list."""
    return _expr("CASE WHEN size({0}) > 0 THEN array_join({0}, ',') END", c)


def parse_flag(c: ColumnOrSql) -> Column:
    """Trimmed, case-insensitive 1/true/t/yes/y give 1, other text 0, NULL stays NULL."""
    if _all_sql(c):
        return _expr("CASE WHEN {0} IS NULL THEN CAST(NULL AS INT) "
                     "ELSE CAST(lower(trim(CAST({0} AS STRING))) IN ('1', 'true', 't', 'yes', 'y')"
                     " AS INT) END", c)
    s = c.cast("string")
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise(
        F.lower(F.trim(s)).isin("1", "true", "t", "yes", "y").cast("int"))
