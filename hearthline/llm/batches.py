"""Apply vectorised functions to a text column in cache-sized blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 2048
ARROW_BATCH_BYTES = 4 << 20
_WORKING_MEMORY_BYTES = 30 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TextBlock:
    """Concatenated UTF-8 texts, each terminated by a newline so that words and lines never span two texts."""

    def __init__(self, texts: list[bytes]) -> None:
        self.texts = texts

    @classmethod
    def of(cls, texts: Iterable[str | None]) -> TextBlock:
        return cls([(text or "").encode() for text in texts])

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def data(self) -> np.ndarray:
        return np.frombuffer(b"\n".join([*self.texts, b""]), np.uint8)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in ``data``, followed by the length of ``data``."""
        return lengths_to_offsets([len(text) + 1 for text in self.texts])

    @cached_property
    def strings(self) -> list[str]:
        return [text.decode(errors="replace") for text in self.texts]

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``data`` and ``offsets`` in Unicode code points instead of bytes."""
        joined = "\n".join([*self.strings, ""]).encode("utf-32-le")
        return np.frombuffer(joined, np.uint32), lengths_to_offsets(
            [len(text) + 1 for text in self.strings]
        )

    def lower(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased."""
        return TextBlock([text.lower() for text in self.texts])


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position. ``positions`` must be sorted ascending."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its positions and concatenate them in order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_text_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """Split a text column into blocks. A single text never spans two blocks."""
    # Allocate and free one large array so that the C allocator reuses memory between blocks instead of remapping it.
    np.empty(_WORKING_MEMORY_BYTES, np.uint8)
    pending: list[bytes] = []
    pending_bytes = 0
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        pending.append(text)
        pending_bytes += len(text)
        if pending_bytes >= BLOCK_BYTES or len(pending) == BLOCK_ROWS:
            yield TextBlock(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield TextBlock(pending)


def make_text_udf(
    block_fn: Callable[[TextBlock], object], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``block_fn`` in an Arrow UDF. It must return one value per text, or a dict of field arrays for a struct."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def to_arrow(values: object, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, dict):
            fields = list(dtype)
            return pa.StructArray.from_arrays(
                [to_arrow(values[f.name], f.type) for f in fields], fields=fields
            )
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            to_arrow(block_fn(block), arrow_type) for block in iter_text_blocks(texts)
        ]
        release_memory()
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    limit_arrow_batches(SparkSession.active())
    return arrow_udf(process_batch, return_type)


def summarize_texts(
    docs: DataFrame,
    text_col: str,
    summarize: Callable[[Iterator[TextBlock]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``summarize`` to each partition's text blocks. It must yield its output rows as dicts of columns."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in summarize(
            block for batch in batches for block in iter_text_blocks(batch.column(0))
        ):
            yield pa.RecordBatch.from_pydict(columns, pa.schema(arrow_type))

    arrow_type = to_arrow_type(DataType.fromDDL(schema))
    limit_arrow_batches(docs.sparkSession)
    return docs.select(text_col).mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory to the OS. A long-lived process would otherwise retain every step's peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
