"""Run NumPy kernels over the texts in Arrow batches, in chunks of bounded byte size."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from linkloom.llm.rows import (
    PREFIXED_TEXT_COLUMN,
    prefix_input_columns,
    text_or_empty,
    restore_with_struct_fields,
)
from linkloom.session import set_defaults

BLANKS = b" \t\n\v\f\r"
CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 64
_BLANK = re.compile(rb"\s")

Kernel = Callable[..., Mapping[str, Sequence]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a size.

    Several copies of each batch are held off-heap, and the 64 MB default does not speed up any of these kernels.
    """
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def chunk_ranges(
    row_sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split rows of the given sizes into consecutive slices of at most ``chunk_bytes`` plus one row."""
    chunk_ids = np.cumsum(row_sizes + _BYTES_PER_ROW, dtype=np.int64) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(row_sizes)]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return the ``chunk_ranges`` for an array of non-null texts."""
    return chunk_ranges(pc.binary_length(texts).to_numpy(), chunk_bytes)


def pieces(text: bytes) -> Iterator[bytes]:
    """Yield one or more segments of the text, split at the first whitespace after every ``CHUNK_BYTES``."""
    start = 0
    while whitespace := _BLANK.search(text, start + CHUNK_BYTES):
        yield text[start : whitespace.end()]
        start = whitespace.end()
    yield text[start:]


def iter_words(text: bytes) -> Iterator[bytes]:
    """Lazily split the text on ASCII whitespace. A full word list would take ten times the memory of the text."""
    return chain.from_iterable(map(bytes.split, pieces(text)))


def make_text_udf(
    kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column, and any extra columns, to a struct with the given ``schema``.

    ``kernel`` takes a list of UTF-8 texts and one Arrow array per extra column, and returns the fields by name.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in chunks(texts, chunk_bytes):
            columns = kernel(
                texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays)
            )
            arrays = [pa.array(columns[field.name], field.type) for field in arrow_type]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    return lambda text, *extra_cols: arrow_udf(apply, spark_type)(
        text.cast("binary"), *extra_cols
    )


def apply_text_kernel(
    documents: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the kernel's output fields via ``make_text_udf``. Only the text leaves the JVM, and there is no shuffle."""
    limit_arrow_batch_size(documents.sparkSession)
    return restore_with_struct_fields(
        prefix_input_columns(documents),
        make_text_udf(kernel, schema, chunk_bytes)(text_or_empty(PREFIXED_TEXT_COLUMN)),
    )


def lengths(items: Iterable) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64)


def hash_words(words: Iterable[Iterable[bytes]]) -> np.ndarray:
    """Return the 64-bit word hashes of several texts as one flat array."""
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64)


def tokenise_and_hash(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and the concatenated ``hash_words`` output. Requires at least one text."""
    hashes = [hash_words([iter_words(text)]) for text in texts]
    return lengths(hashes), np.concatenate(hashes)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each group in a flat array, given the group sizes."""
    return np.cumsum(counts) - counts


def group_member_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group ID and within-group index of each element of a flat array, given the group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - group_offsets(counts)[group_ids]


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values to 64 bits using the SplitMix64 finaliser."""
    value = first * np.uint64(0x9E3779B97F4A7C15) + second
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value ^= value >> shift
        value *= np.uint64(factor)
    return value ^ (value >> 31)
