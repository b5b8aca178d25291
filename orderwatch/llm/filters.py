"""A set of 64-bit keys as one field of bits, to spare other keys a shuffle.

A key that is in the set always passes; another one passes by chance, the more often the larger
the set is for its field. So what passes must still be checked, and the size in memory is known
beforehand. The keys are dealt out by part of the field, four bytes for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
#: Bits of a part, and bits of a key besides its place that tell keys of one place apart.
PART, MORE = 15, 17
PACKED = "part int, places binary"


def packed(keys: np.ndarray, size: int = BITS) -> pa.RecordBatch:
    """Unsigned ``keys`` by part of a field of ``size`` bits; of equal keys two are enough."""
    place = keys & np.uint64(size - 1)
    more = (keys >> np.uint64(size.bit_length() - 1)) & np.uint64((1 << MORE) - 1)
    both = np.sort((place >> np.uint64(PART) << np.uint64(32)) | (more << np.uint64(PART)) | (place & np.uint64((1 << PART) - 1)))
    both = both[np.append(np.ones(min(2, len(both)), bool), both[2:] != both[:-2])]
    part = (both >> np.uint64(32)).astype(np.int32)
    opens = np.flatnonzero(np.diff(part, prepend=-1))
    ends = (np.append(opens, len(both)) * 4).astype(np.int32)
    places = pa.Array.from_buffers(pa.binary(), len(opens), [None, pa.py_buffer(ends), pa.py_buffer(both.astype(np.uint32))])
    return pa.RecordBatch.from_arrays([pa.array(part[opens]), places], ["part", "places"])


def field(rows: DataFrame, size: int = BITS, repeated: bool = False) -> np.ndarray:
    """The field of all keys in ``rows`` of ``packed`` keys, or of those that came more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = []
            for places in batch["places"]:
                values = np.frombuffer(b"".join(places.as_py()), np.uint32)
                if repeated:
                    values = np.sort(values)
                    values = values[1:][values[1:] == values[:-1]]
                bits = np.zeros(1 << PART, bool)
                bits[values & np.uint32((1 << PART) - 1)] = True
                fields.append(np.packbits(bits, bitorder="little").tobytes() if len(values) else None)
            yield pa.RecordBatch.from_arrays([batch["part"], pa.array(fields, pa.binary())], ["part", "bits"])

    parts = rows.groupBy("part").agg(F.collect_list("places").alias("places")).mapInArrow(run, "part int, bits binary")
    bits, length = np.zeros(size // 8, np.uint8), 1 << PART - 3
    for part, some in parts.where("bits is not null").collect():
        bits[part * length:(part + 1) * length] = np.frombuffer(some, np.uint8)
    return bits


def bit_filter(keys: DataFrame, key: str, size: int = BITS, repeated: bool = False) -> np.ndarray:
    """The field for the column ``key``, or for its values in more than one row; 16 MB unless asked otherwise."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in gathered(batch["key"].to_numpy().view(np.uint64) for batch in batches):
            yield packed(values, size)

    return field(keys.select(F.col(key).cast("long").alias("key")).where("key is not null").mapInArrow(run, PACKED), size, repeated)


def gathered(arrays: Iterator[np.ndarray], size: int = 1 << 21) -> Iterator[np.ndarray]:
    """The same values in arrays of about ``size``, so that a part of a field gets few, long rows."""
    held, count = [], 0
    for array in arrays:
        held.append(array)
        count += len(array)
        if count >= size:
            yield np.concatenate(held)
            held, count = [], 0
    if held:
        yield np.concatenate(held)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` may be in the set."""
    place = (keys & np.uint64(8 * len(bits) - 1)).view(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
