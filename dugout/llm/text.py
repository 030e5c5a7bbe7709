"""Column expressions over whole texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Anything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_WHITE = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The whitespace-free words of a text; none for an empty or blank one."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def windows(parts: Column, size: int, hashed=F.xxhash64) -> Column:
    """Hash of every run of ``size`` neighbouring array elements.

    ``parts`` must be a plain column: an expression would be computed anew for
    every window.
    """
    return F.when(F.size(parts) >= size, F.transform(
        F.sequence(F.lit(0), F.size(parts) - size),
        lambda i: hashed(*[F.get(parts, i + k) for k in range(size)]))).otherwise(
            F.array().cast("array<bigint>"))
