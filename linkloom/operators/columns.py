"""Helpers for adding expensive columns without rebuilding or re-evaluating their expressions."""

from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, posexplode_outer

from linkloom.functions.strings import TextStep


def cached_expression(
    df: DataFrame, function: Callable[..., Column], name: str, *arguments: Hashable
) -> Column:
    """Return the expression ``function(col(name), *arguments)``, cached per session.

    Building a text expression takes hundreds of JVM calls, and a streaming query needs it for every micro-batch.
    """
    return _built(df.sparkSession, function, name, arguments)


@lru_cache(maxsize=256)
def _built(
    session: SparkSession, function: Callable[..., Column], name: str, arguments: tuple
) -> Column:
    return function(col(name), *arguments)


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters and joins from recomputing it.

    Catalyst pushes a predicate through a projection by inlining the column's expression. It does not
    do so through a generator, and exploding a single-element array is otherwise a no-op.
    """
    return df.withColumn(name, explode(array(value)))


def apply_text_steps(df: DataFrame, name: str, steps: Iterable[TextStep]) -> DataFrame:
    """Apply ``steps`` to a text column in order, passing each the previous result as a plain column reference."""
    for step in steps:
        df = df.withColumn(name, cached_expression(df, step, name))
    return with_pushdown_barrier(df, name, col(name))


def explode_with_position(
    df: DataFrame,
    array_col: Column | str,
    position_col: str,
    item_col: str,
    *keep_cols: str
) -> DataFrame:
    """Explode an array into one row per element, with ``keep_cols``, the 1-based position and the element."""
    # With an inner explode, Catalyst would infer a filter on the array's size and recompute the array for it.
    exploded = df.select(
        *keep_cols, posexplode_outer(array_col).alias(position_col, item_col)
    )
    return exploded.filter(col(position_col).isNotNull()).withColumn(
        position_col, col(position_col) + 1
    )
