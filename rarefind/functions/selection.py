"""Column selection by ordered list, by name prefix or by exclusion."""

from __future__ import annotations

from pyspark.sql import DataFrame


def select_features(df: DataFrame, columns=None, prefix: str | None = None, exclude=None) -> DataFrame:
    """Project ``df`` onto its feature columns.

    ``columns`` keeps exactly those, in that order (a missing one raises);
    ``prefix`` keeps the columns whose name starts with it, in table order;
    ``exclude`` drops the named columns and keeps the rest in table order.
    """
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise KeyError(f"missing column(s): {', '.join(missing)}")
        return df.select(*columns)
    if prefix is not None:
        return df.select(*[c for c in df.columns if c.startswith(prefix)])
    if exclude is not None:
        return df.drop(*exclude)
    return df
