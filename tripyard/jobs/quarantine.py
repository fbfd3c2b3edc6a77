"""A strict CSV load that quarantines malformed lines instead of setting their fields to null."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.names import extract_dataset_name
from tripyard.operators.csv_checks import check_lines
from tripyard.services import Schema
from tripyard.session import scoped_settings

# Whole-stage codegen fuses the checks into a method too large to JIT-compile, which runs at less than half the speed.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": 8000}


@dataclass(frozen=True)
class StrictLoadResult:
    """The accepted and quarantined rows written by a strict load, each with its source ``file_name`` and ``line_no``."""

    accepted: DataFrame
    quarantined: DataFrame


def load_or_quarantine(
    lines: DataFrame, schema: Schema, output: str
) -> StrictLoadResult:
    """Write valid lines as typed rows to ``<output>/verdict=accepted`` and the rest to ``<output>/verdict=quarantined``.

    Quarantined rows include the raw text and a rejection reason. Both partitions are written in one pass and one
    commit, so every line lands in exactly one of them. Fails if ``output`` already exists.
    """
    is_valid = F.isnull("reason")
    validated_df = check_lines(lines, schema).withColumns(
        {
            "line_text": F.when(~is_valid, F.col("line_text")),
            "dataset": extract_dataset_name("file_name"),
            "verdict": F.when(is_valid, "accepted").otherwise("quarantined"),
        }
    )
    with scoped_settings(lines.sparkSession, _CODEGEN_CONF):
        validated_df.write.partitionBy("verdict").parquet(output)
    written_df = lines.sparkSession.read.schema(validated_df.schema).parquet(output)
    is_accepted = F.col("verdict") == "accepted"
    return StrictLoadResult(
        accepted=written_df.filter(is_accepted).select(
            "file_name", "line_no", *schema, "dataset"
        ),
        quarantined=written_df.filter(~is_accepted).select(
            "file_name", "line_no", "line_text", "reason", "bad_column"
        ),
    )
