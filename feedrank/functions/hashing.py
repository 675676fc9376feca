"""Layout-independent pseudo-random draws.

``sample`` and ``sampleBy`` depend on how rows are partitioned, so the same seed
can keep different rows on another cluster.  Here a draw is a pure function of
the key: the first 8 hex digits of the MD5 of ``"<seed>|<salt>|<key>"``, read as
an unsigned 32-bit integer and divided by 2**32.  It runs inside whole-stage
codegen and needs no shuffle, so restricting a table to a sample is a filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_text(*parts: Column | str | int) -> Column:
    """Join the parts with ``|``; integers are written in decimal."""
    cols = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit("|"))
        if isinstance(part, Column):
            cols.append(part.cast("string"))
        else:
            cols.append(F.lit(str(part)))
    return F.concat(*cols)


def unit_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """A double in [0, 1) drawn from ``seed``, ``salt`` and the key columns."""
    digest = F.md5(key_text(seed, salt, *(F.col(k) if isinstance(k, str) else k for k in keys)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").cast("double") / F.lit(TWO_POW_32)


def unit_hash_sql(seed: int, salt: str, *keys: str) -> str:
    """The same draw as DuckDB SQL text, for SQL statements of the expected results."""
    key = " || '|' || ".join([f"'{seed}'", f"'{salt}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(CAST('0x' || substr(md5({key}), 1, 8) AS UBIGINT) AS DOUBLE) / 4294967296.0)"
