"""Utilities for running NumPy code over Spark's Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.session import get_parallelism

SLICE_BYTES = 2**18
SUM_BLOCK_CELLS = 2**16
SPLITS_PER_SUM = 16

RecordBatches = Iterable[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices `start, ..., start + length - 1` of each range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. All key arrays must be the same length."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices that may exceed `target_size` by less than their last item."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def value_lengths(column: pa.Array) -> np.ndarray:
    """Return each list's element count or string's byte length. Structs use their first field."""
    if pa.types.is_struct(column.type):
        return value_lengths(column.field(0))
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64)


def iter_slices(batches: RecordBatches, column: str) -> Iterator[pa.RecordBatch]:
    """Yield batch slices sized so that `column` fits in the CPU cache."""
    for batch in batches:
        for row_slice in chunk_by_size(value_lengths(batch[column]), SLICE_BYTES):
            yield batch[row_slice]


def iter_group_slices(
    batches: RecordBatches, key: str, column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of complete groups whose `column` lengths total about `target_size`.

    Rows must be sorted by the numeric `key`.
    """
    for batch in _rebatch_by_group(batches, key):
        starts = find_run_starts(batch[key].to_numpy())
        offsets = np.append(starts, batch.num_rows)
        for group_slice in chunk_by_size(
            np.add.reduceat(value_lengths(batch[column]), starts), target_size
        ):
            yield batch[offsets[group_slice.start] : offsets[group_slice.stop]]


def _rebatch_by_group(batches: RecordBatches, key: str) -> Iterator[pa.RecordBatch]:
    """Realign batches to group boundaries. Groups are buffered, so their size must be bounded."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_run_starts(combined[key].to_numpy())[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending


def unpack_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat array of `dtype` and the value offsets."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and offsets. Inverse of `unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_batches(
    frame: DataFrame, func: Callable[[RecordBatches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields lists of columns in `schema` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_with_schema(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return frame.mapInArrow(apply_with_schema, schema)


def map_column(
    column: Column,
    func: Callable[[Iterator[pa.Array]], Iterable[Sequence]],
    schema: str,
) -> Column:
    """Map `column` to a struct with an Arrow UDF. `func` yields the fields for each input slice."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def apply_with_schema(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            array[row_slice]
            for array in arrays
            for row_slice in chunk_by_size(value_lengths(array), SLICE_BYTES)
        )
        for columns in func(slices):
            yield pa.record_batch(list(columns), schema=arrow_schema).to_struct_array()

    # Mark as nondeterministic so the optimizer does not evaluate the UDF once for a filter and
    # again for the projection.
    return F.arrow_udf(apply_with_schema, struct_type).asNondeterministic()(column)


def sum_over_partitions(
    frame: DataFrame,
    partial: Callable[[RecordBatches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `partial` to each partition of `frame` and sum the resulting arrays of fixed `shape`.

    Partial arrays are split into blocks and summed on the executors, so only the total is
    collected, in single precision. Each task reads several input splits to keep the arrays small
    relative to the input.
    """
    schema = "start long, cells array<float>"

    def build_block_row(start: int, block: np.ndarray) -> list:
        return [
            [start],
            pa.ListArray.from_arrays([0, len(block)], block.astype(np.float32)),
        ]

    def compute_partial_blocks(batches: RecordBatches) -> Iterator[list]:
        cells = partial(batches).ravel()
        for start in range(0, len(cells), SUM_BLOCK_CELLS):
            block = cells[start : start + SUM_BLOCK_CELLS]
            if block.any():
                yield build_block_row(start, block)

    def sum_blocks(batches: RecordBatches) -> Iterator[list]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in zip(
                batch["start"].to_pylist(), batch["cells"], strict=True
            ):
                totals[start] = totals.get(start, 0) + block.values.to_numpy().astype(
                    float
                )
        return starmap(build_block_row, totals.items())

    num_partitions = max(
        get_parallelism(frame.sparkSession),
        frame.rdd.getNumPartitions() // SPLITS_PER_SUM,
    )
    blocks_df = map_batches(
        frame.coalesce(num_partitions), compute_partial_blocks, schema
    ).repartition("start")
    block_sums = map_batches(blocks_df, sum_blocks, schema).toArrow()
    total = np.zeros(np.prod(shape), np.float32)
    for start, block in zip(
        block_sums["start"].to_pylist(), block_sums["cells"], strict=True
    ):
        total[start : start + len(block)] = block.values.to_numpy()
    return total.reshape(shape)
