"""Array expressions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
)

from linkloom.functions.strings import let

_SCAN_BLOCK_SIZE = 128


def array_scan(
    items: Column, initial_state: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Like ``aggregate``, but return ``initial_state`` and the state after each item. States must not be null.

    Appending to an array copies it, so states are accumulated in small blocks and only the last state
    of each block is carried over to the next.
    """

    def append_state(states: Column, item: Column) -> Column:
        return array_append(states, merge(element_at(states, -1), item))

    def scan_in_blocks(array: Column) -> Column:
        def append_block(blocks: Column, block_start: Column) -> Column:
            last_state = F.slice(element_at(blocks, -1), -1, 1)
            states = aggregate(
                F.slice(array, block_start, _SCAN_BLOCK_SIZE), last_state, append_state
            )
            return array_append(blocks, F.slice(states, 2, _SCAN_BLOCK_SIZE))

        block_starts = sequence(
            lit(1), greatest(size(array), lit(1)), lit(_SCAN_BLOCK_SIZE)
        )
        return flatten(
            aggregate(block_starts, F.array(F.array(initial_state)), append_block)
        )

    return let(items, scan_in_blocks)
