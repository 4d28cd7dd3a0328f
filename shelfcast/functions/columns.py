"""Column-level helpers shared by the operators.

All of these build JVM-side expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of run time stamps, for example 20170816T093000Z (UTC).
RUN_STAMP_PYTHON_FORMAT = "%Y%m%dT%H%M%SZ"
RUN_STAMP_SPARK_FORMAT = "yyyyMMdd'T'HHmmssX"
RUN_STAMP_PATTERN = r"^[0-9]{8}T[0-9]{6}Z$"

# Text that stands for a missing category value before encoding.
MISSING_CATEGORY = "__missing__"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(date: str | Column) -> Column:
    """Day of week with Monday 0 to Sunday 6 (Spark's ``dayofweek`` is Sunday 1)."""
    return F.weekday(col(date))


def calendar_columns(date: str | Column = "date") -> dict[str, Column]:
    """Calendar fields of a date, with the narrow integer types of the feature matrix.

    ``weekofyear`` is the ISO week while ``year`` is the calendar year, so
    2017-01-01 is week 52 of year 2017.
    """
    d = col(date)
    dow = weekday(d)
    return {
        "year": F.year(d).cast("smallint"),
        "month": F.month(d).cast("tinyint"),
        "dayofmonth": F.dayofmonth(d).cast("tinyint"),
        "dayofweek": dow.cast("tinyint"),
        "weekofyear": F.weekofyear(d).cast("smallint"),
        "weekend": F.when(dow >= 5, 1).otherwise(0).cast("tinyint"),
    }


def clip_nonnegative(x: str | Column) -> Column:
    """Floor at 0 while keeping a missing value missing (``greatest`` would turn NULL into 0)."""
    c = col(x)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def log_sales(x: str | Column) -> Column:
    """``ln(1 + x)``: the training scale.  NULL when ``x`` is NULL or at most -1."""
    c = col(x)
    return F.when(c > -1, F.log1p(c))


def from_log_sales(x: str | Column) -> Column:
    """``e^x - 1``: back from the training scale to units."""
    return F.expm1(col(x))


def category_text(x: str | Column) -> Column:
    """A category value as text for encoding; NULL becomes ``__missing__``."""
    return F.coalesce(col(x).cast("string"), F.lit(MISSING_CATEGORY))


def run_stamp(now: datetime | None = None) -> str:
    """UTC time stamp of a run, such as ``20170816T093000Z``."""
    return (now or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime(RUN_STAMP_PYTHON_FORMAT)


def parse_run_stamp(x: str | Column) -> Column:
    """Read a run stamp as a timestamp; NULL unless the text has exactly the stamp form.

    The trailing ``Z`` is parsed as the UTC offset, so the result does not
    depend on the session time zone.
    """
    c = col(x)
    return F.when(
        c.rlike(RUN_STAMP_PATTERN),
        F.try_to_timestamp(c, F.lit(RUN_STAMP_SPARK_FORMAT)),
    )


def rmsle_terms(actual: str | Column, forecast: str | Column) -> Column:
    """Squared log error of one row, with both sides floored at 0 first."""
    a = F.log1p(clip_nonnegative(actual))
    f = F.log1p(clip_nonnegative(forecast))
    return F.pow(a - f, 2)
