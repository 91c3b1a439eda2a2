"""Deterministic train/test split of articles, reproducible across runs and machines."""

from pyspark.sql import Column
from pyspark.sql.functions import crc32


def is_held_out(iri: Column) -> Column:
    """Return true for about 20% of IRIs: those whose CRC-32 is divisible by 5."""
    return crc32(iri.cast("binary")) % 5 == 0
