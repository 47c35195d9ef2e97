"""Scalar column expressions used across the warehouse.

Every function returns a native Spark ``Column`` so expressions stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..specs import EntitySpec

# English weekday and month names are padded with spaces to nine characters, the width
# of the longest names ("Wednesday", "September").
NAME_WIDTH = 9

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: str | Column, dtype: str, label: str) -> Column:
    """Cast text to ``dtype``; a non-NULL value that does not parse (or, for a decimal, does
    not fit the scale exactly) fails the query.

    NULL stays NULL. The check does not depend on the session's ANSI setting.
    """
    src = col_of(c)
    parsed = src.try_cast(dtype)
    bad = src.isNotNull() & parsed.isNull()
    if dtype.startswith("decimal"):
        # Decimal text must fit the scale exactly: 12.345 is not silently rounded to 12.35.
        bad = bad | (parsed.isNotNull() & (src.try_cast("decimal(38,18)") != parsed))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable {label} for {dtype}: "), src))).otherwise(parsed)


def default_if_null(c: str | Column, value) -> Column:
    """Replace NULL with a default (0, 'unknown', '' or a floor date)."""
    return F.coalesce(col_of(c), F.lit(value))


def hash_key(c: str | Column, default: str = "unknown") -> Column:
    """Surrogate key: lower-case hex MD5 of the UTF-8 text, or of ``default`` when NULL."""
    return F.md5(F.coalesce(col_of(c), F.lit(default)))


def composite_hash_key(columns: list[str | Column], sep: str = "|") -> Column:
    """MD5 of the parts joined by ``sep``, each NULL part taken as the empty string."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in columns]
    return F.md5(F.concat_ws(sep, *parts))


def to_day(c: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return col_of(c).cast("date")


def date_key(c: str | Column) -> Column:
    """Integer YYYYMMDD of a date; NULL stays NULL."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(c: str | Column) -> Column:
    """Monday is 1 and Sunday is 7."""
    return (F.weekday(col_of(c)) + 1).cast("int")


def day_name(c: str | Column) -> Column:
    """Full English weekday name, right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(col_of(c), "EEEE"), NAME_WIDTH, " ")


def month_name(c: str | Column) -> Column:
    """Full English month name, right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(col_of(c), "MMMM"), NAME_WIDTH, " ")


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(col_of(c).cast("date"), "month")


def value_segment(amount: str | Column, high=5000) -> Column:
    """'high_value' at or above ``high``, 'active' above zero, else 'no_orders'."""
    a = col_of(amount)
    return (F.when(a >= F.lit(high), F.lit("high_value"))
            .when(a > 0, F.lit("active"))
            .otherwise(F.lit("no_orders")))


def ntz_to_micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a zoneless timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col_of(c))


def micros_to_ntz(c: str | Column) -> Column:
    """Zoneless timestamp from microseconds since the epoch, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", col_of(c).cast("bigint"), F.expr(EPOCH_NTZ))


def utc_iso_text(c: str | Column) -> Column:
    """ISO-8601 text of an instant in UTC with six fractional digits and a trailing Z."""
    utc_wall = F.to_utc_timestamp(col_of(c), F.current_timezone())
    return F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def parse_utc_iso(c: str | Column) -> Column:
    """Instant from ISO-8601 text with a zone designator such as Z or +01:00."""
    return F.to_timestamp(col_of(c))


def typed_from_text(c: str | Column, dtype: str, label: str) -> Column:
    """Type a text field of a change record or extract by its bronze type, failing on bad text."""
    if dtype == "timestamp_ntz":
        return micros_to_ntz(strict_cast(c, "bigint", label))
    if dtype == "timestamp":
        src = col_of(c)
        parsed = parse_utc_iso(src)
        return (F.when(src.isNotNull() & parsed.isNull(),
                       F.raise_error(F.concat(F.lit(f"unparsable {label} for timestamp: "), src)))
                .otherwise(parsed))
    return strict_cast(c, dtype, label)


def bronze_projection(spec: EntitySpec) -> list[Column]:
    """Casts and renames from an all-text raw extract to the bronze columns of ``spec``."""
    cols = []
    for c in spec.columns:
        if c.dtype == "string":
            cols.append(F.col(c.raw).alias(c.name))
        else:
            cols.append(strict_cast(c.raw, c.dtype, f"{spec.raw_table}.{c.raw}").alias(c.name))
    return cols


UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def packed(name: str) -> Column:
    """An identifier in as few bytes as possible, for rows that cross the network; ``unpacked`` restores it.

    A UUID becomes its 16 bytes. Any other text keeps its own, with one more from 16 on, so that no
    two texts become equal. The order of texts is lost.
    """
    raw = F.col(name).cast("binary")
    return (F.when(F.col(name).rlike(UUID), F.unhex(F.replace(F.col(name), F.lit("-"), F.lit(""))))
            .when(F.octet_length(raw) < 16, raw).otherwise(F.concat(raw, F.lit(b"\0"))).alias(name))


def unpacked(name: str) -> Column:
    digits, size = F.lower(F.hex(name)), F.octet_length(name)
    uuid = F.concat_ws("-", *[F.substring(digits, at, n) for at, n in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]])
    return (F.when(size == 16, uuid).when(size < 16, F.col(name).cast("string"))
            .otherwise(F.substring(F.col(name), F.lit(1), size - 1).cast("string")).alias(name))
