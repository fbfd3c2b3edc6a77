"""Join a key-value lookup table to a large, possibly skewed fact table using a broadcast or salted join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 * 1024 * 1024
"""Maximum size of a broadcast table."""

SALTS = 64
"""Number of salt buckets per join key when the lookup is too large to broadcast."""


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast. Measures the rows, as compressed file sizes are misleading."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


@dataclass(frozen=True)
class Lookup:
    """A two-column (key, value) lookup table. Duplicate keys fan out the matching fact rows."""

    rows: DataFrame
    is_small: bool
    match_nulls: bool = False

    @classmethod
    def measured(cls, df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> Lookup:
        """Create a lookup from ``df``, checking its size once for all subsequent joins."""
        return cls(df, fits_broadcast(df, max_bytes))

    def attach(
        self, facts: DataFrame, join_key: str, output_col: str, how: str = "left"
    ) -> DataFrame:
        """Join the lookup to ``facts`` on ``join_key`` and add its value as ``output_col``.

        A small lookup is broadcast to avoid shuffling the facts. A large one is replicated once per salt, and the
        facts are salted by input partition ID. This splits a hot key even if its rows are identical, and keeps
        partition assignment deterministic across task retries.
        """
        lookup_df = self.rows.toDF("_key", output_col)
        key_match = (
            F.col(join_key).eqNullSafe(F.col("_key"))
            if self.match_nulls
            else F.col(join_key) == F.col("_key")
        )
        if self.is_small:
            return facts.join(F.broadcast(lookup_df), key_match, how).drop("_key")
        salted_facts = facts.withColumn("_salt", F.spark_partition_id() % SALTS)
        salted_lookup = lookup_df.withColumn(
            "_key_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
        joined = salted_facts.join(
            salted_lookup, key_match & (F.col("_salt") == F.col("_key_salt")), how
        )
        return joined.drop("_key", "_salt", "_key_salt")
