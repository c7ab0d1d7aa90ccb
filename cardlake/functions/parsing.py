"""Column rules that turn raw text fields into typed values.

Every rule is a ``Column -> Column`` function built from Spark built-ins, so it
stays inside whole-stage code generation and never throws on dirty input, with
ANSI mode on or off: bad values become NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optionally surrounded by white space. Exponents, NaN,
# Infinity, thousands separators and currency words are not plain numbers.
PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"
# A plain integer, as the CSV loader accepts it for id columns.
PLAIN_INTEGER = r"^[+-]?\d+\z"
# Event times: yyyy-MM-dd HH:mm:ss, with 'T' accepted in place of the space.
EVENT_TIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})\z"
# Positions (1-based start, width) of year, month, day, hour, minute and second in an event time.
EVENT_FIELDS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
# Month-year values after '/' has become '-': two month digits, four year digits.
MONTH_YEAR = r"^(0[1-9]|1[0-2])-(\d{4})\z"
# Lenient month-year, one or two month digits (the corrected rule set).
MONTH_YEAR_LENIENT = r"^(0?[1-9]|1[0-2])-(\d{4})\z"

# Text values that Spark's boolean cast accepts, after trimming and lower-casing.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(text: Column | str) -> Column:
    """The double value of ``text`` when it is a plain decimal number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_NUMBER), F.trim(t).cast("double"))


def parse_money(text: Column | str, strip_commas: bool = False) -> Column:
    """Money text such as ``$52000`` to a double.

    Every ``$`` is removed and what remains must be a plain decimal number, so
    ``$45,000``, ``unknown`` and empty text give NULL. ``strip_commas`` also
    removes thousands separators (the corrected rule set).
    """
    pattern = "[$,]" if strip_commas else "[$]"
    return plain_number(F.regexp_replace(_col(text), pattern, ""))


def parse_amount(text: Column | str, keep_sign: bool = False) -> Column:
    """Transaction amount text to a double.

    As written, every ``$``, ``,`` and ``-`` is removed before the value is
    read, so refunds turn positive. ``keep_sign`` keeps a minus sign wherever it
    stood (``-$5.00`` and ``$-5.00`` both give -5).
    """
    t = _col(text)
    magnitude = plain_number(F.translate(t, "$,-", ""))
    if not keep_sign:
        return magnitude
    return F.when(t.contains("-"), -magnitude).otherwise(magnitude)


def money_decimal(value: Column | str) -> Column:
    """A parsed money double as an exact decimal for summing.

    Summing doubles depends on row order; the decimal keeps sums exact so the
    rounded totals are the same however the rows are partitioned.
    """
    return _col(value).cast("decimal(38,6)")


def round_money(total: Column, places: int = 2) -> Column:
    """Round half away from zero to ``places`` and expose the value as a double."""
    return F.round(total, places).cast("double")


def sum_money(value: Column | str, places: int = 2) -> Column:
    """Sum of the non-NULL amounts, exact, rounded half away from zero; NULL when none."""
    return round_money(F.sum(money_decimal(value)), places)


def avg_money(value: Column | str, places: int = 2) -> Column:
    """Mean of the non-NULL amounts, exact, rounded half away from zero; NULL when none."""
    return round_money(F.avg(money_decimal(value)), places)


def first_of_month(year: Column | str, month: Column | str) -> Column:
    """First day of ``year``-``month``; NULL unless the month is 1-12 and the year 1-9999."""
    y, m = _col(year), _col(month)
    ok = m.between(1, 12) & y.between(1, 9999)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def parse_month_year(text: Column | str, lenient: bool = False) -> Column:
    """``MM/yyyy`` text to the first day of that month.

    ``/`` becomes ``-``; then exactly two month digits 01-12, ``-`` and four
    year digits are required, so ``3/2022``, ``13/2021``, ``March 2023`` and
    ``2024-03`` give NULL. ``lenient`` also accepts one-digit months.
    """
    t = F.regexp_replace(_col(text), "/", "-")
    pattern = MONTH_YEAR_LENIENT if lenient else MONTH_YEAR
    month = F.regexp_extract(t, pattern, 1).try_cast("int")
    year = F.regexp_extract(t, pattern, 2).try_cast("int")
    return F.when(t.rlike(pattern), first_of_month(year, month))


def year_to_date(year: Column | str) -> Column:
    """A four-digit year to 1 January of it, else NULL."""
    y = _col(year)
    return F.when(y.between(1000, 9999), F.make_date(y, F.lit(1), F.lit(1)))


def parse_flag(text: Column | str) -> Column:
    """Flag text to a boolean: trimmed, case ignored, t/true/y/yes/1 and f/false/n/no/0."""
    t = F.lower(F.trim(_col(text)))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def parse_event_time(text: Column | str) -> Column:
    """Event time text to a wall-clock ``timestamp_ntz``.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with a space or ``T``. Other layouts,
    impossible dates such as 2016-02-30 and out-of-range clock fields give
    NULL. The value carries no time zone, so date parts and hours do not move
    with the session time zone or daylight saving. Once the layout matches,
    every field sits at a fixed position, so fields are cut by position.
    """
    t = _col(text)
    part = [F.substring(t, pos, width).try_cast("int") for pos, width in EVENT_FIELDS]
    ok = t.rlike(EVENT_TIME) & (part[3] <= 23) & (part[4] <= 59) & (part[5] <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(*part))


def cast_event_time(text: Column | str) -> Column:
    """The same value as :func:`parse_event_time` by one cast, which is cheaper where several passes read the time."""
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME), t.try_cast("timestamp_ntz"))


def wall_clock(moment: _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock moment, independent of any time zone."""
    if not isinstance(moment, _dt.datetime):
        moment = _dt.datetime(moment.year, moment.month, moment.day)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def whole_years(start: Column | str, as_of: Column | _dt.date) -> Column:
    """Whole years from ``start`` to ``as_of``, truncated toward zero (negative for later dates)."""
    end = F.lit(as_of) if isinstance(as_of, _dt.date) else _col(as_of)
    return (F.months_between(end, _col(start)) / 12).cast("int")


def clock_text(ts: Column | str) -> Column:
    """``HH:mm:ss`` of a timestamp, built from its fields so no time zone applies."""
    t = _col(ts)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(two(F.hour(t)), F.lit(":"), two(F.minute(t)), F.lit(":"), two(F.second(t)))


def zip_text(zip_code: Column | str, pad: bool = False) -> Column:
    """A ZIP code held as a double (``501.0``) to its whole part as text (``501``).

    ``pad`` left-pads shorter codes to five digits without truncating longer ones.
    """
    z = _col(zip_code)
    whole = F.when(~F.isnan(z) & (F.abs(z) < 1e18), z.cast("bigint").cast("string"))
    if not pad:
        return whole
    return F.when(F.length(whole) < 5, F.lpad(whole, 5, "0")).otherwise(whole)


def digit_count(number: Column | str) -> Column:
    """Digits of an integer written in decimal, sign excluded; NULL for NULL."""
    n = _col(number)
    return F.length(F.abs(n).cast("string")).cast("int")
