"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and is pushed into scans where Spark can.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarefind.columns import RECORD_COLUMNS

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the value is NULL or NaN (a double column) -- pandas' notion of missing."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def present(c) -> Column:
    """The value, or NULL when it is NULL or NaN; aggregates then skip it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def amount_log(amount="Amount") -> Column:
    """ln(1 + Amount); NULL when Amount is NULL or <= -1, NaN when it is NaN."""
    a = col(amount)
    return F.when(F.isnan(a), F.lit(float("nan"))).when(a > -1, F.log1p(a))


def time_hour(time="Time") -> Column:
    """Hour of day as a fraction in [0, 24): (Time mod 86400, taken non-negative) / 3600."""
    return F.pmod(col(time), F.lit(float(SECONDS_PER_DAY))) / F.lit(float(SECONDS_PER_HOUR))


def hour_of_day(time="Time") -> Column:
    """Whole hour of day 0..23 of a seconds offset, negative offsets wrapping to the day before."""
    return F.floor(time_hour(time)).cast("int")


def failure_columns(columns=RECORD_COLUMNS, label: str | None = "Class"):
    """Ordered (column, failure, predicate) checks that make a row unusable for training."""
    checks = []
    for c in columns:
        checks.append((c, "null", F.col(c).isNull()))
        checks.append((c, "nan", F.isnan(F.col(c))))
        if c == "Amount":
            checks.append((c, "out_of_range", F.col(c) <= -1))
    if label is not None:
        checks.append((label, "null", F.col(label).isNull()))
        checks.append((label, "out_of_range", ~F.col(label).isin(0, 1)))
    return checks


def first_failure(columns=RECORD_COLUMNS, label: str | None = "Class") -> tuple[Column, Column]:
    """(failed_column, failure) of the first failing check in column order; NULLs when valid.

    The checks of one column come before those of the next, so the column named is the
    first unusable one in table order.  The checks form one boolean array, and the
    first true position indexes the names, which keeps the expression small.
    """
    checks = failure_columns(columns, label)
    flags = F.array(*[F.coalesce(chk[2], F.lit(False)) for chk in checks])
    pos = F.array_position(flags, True)
    names = F.array(*[F.lit(chk[0]) for chk in checks])
    kinds = F.array(*[F.lit(chk[1]) for chk in checks])
    return (
        F.when(pos > 0, F.element_at(names, pos.cast("int"))),
        F.when(pos > 0, F.element_at(kinds, pos.cast("int"))),
    )


def is_valid(columns=RECORD_COLUMNS, label: str | None = "Class") -> Column:
    """A row is valid when no value is NULL or NaN, Amount > -1 and the label is 0 or 1."""
    conds = [~is_missing(c) for c in columns]
    if "Amount" in columns:
        conds.append(F.col("Amount") > -1)
    if label is not None:
        conds.append(F.col(label).isin(0, 1))
    return reduce(lambda a, b: a & b, conds)


def seeded_draw(seed: int, salt: str, columns) -> Column:
    """A 64-bit pseudo-random draw fixed by the seed, a salt and the row's values.

    It depends only on the row, never on partitioning or order, so seeded choices
    are reproducible on any cluster.  Fully identical rows draw the same value;
    the ranking operators break such ties without looking at physical position.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in columns])


def unit_uniform(seed: int, salt: str, *cols) -> Column:
    """A uniform number in [0, 1) derived from a seeded hash of the given columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    # The low 53 bits of the hash, scaled to [0, 1).
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
