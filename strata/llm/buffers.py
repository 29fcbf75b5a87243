"""Arrow text columns as byte arrays, for operators that compute over whole batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str, most: int = 1 << 22
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``most`` bytes of text; a longer text stands alone.

    Yields the rows, the UTF-8 bytes of their texts one after the other, and the offset of each
    text in them, with the end. NULL counts as empty.
    """
    for batch in batches:
        column = batch.column(text)
        kind = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
        raw = column.cast(kind).fill_null(pa.scalar(b"", pa.large_binary()).cast(kind))
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1] if len(raw) else np.zeros(1, np.int64)
        data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(raw):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            own = offsets[row : end + 1]
            yield batch.slice(row, end - row), data[own[0] : own[-1]], own - own[0]
            row = end
