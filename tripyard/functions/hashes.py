"""Row hashing to identify records that have no primary key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.casts import quoted, text_literal
from tripyard.services import Schema


def row_hash(schema: Schema) -> Column:
    """Return a 128-bit row hash. The probability of any collision among a trillion rows is about 1 in 10^15.

    Each value is hashed with its column name and nulls are skipped, so reordering columns or adding an all-null column
    does not change the hash. Column types do affect it.
    """
    name_value_exprs = (
        f"IF({quoted(name)} IS NULL, NULL, {text_literal(name)}), {quoted(name)}"
        for name in sorted(map(str.lower, schema))
    )
    hash_args = ", ".join(name_value_exprs)
    return F.expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )
