"""Vectorised operations on batches of texts, for use inside Spark tasks."""

import unicodedata
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barwright.llm.columns import sanitize_text, with_struct_fields

# Texts are processed in chunks of this size because the intermediate arrays are many times larger than the input.
CHUNK_BYTES = 256 << 10

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
ROW_BYTES = 64


class Ragged(NamedTuple):
    """A ragged array stored as flat items and offsets: row ``i`` is ``items[offsets[i]:offsets[i + 1]]``."""

    items: pa.Array | np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column that contains no nulls."""
        items = pc.list_flatten(lists)
        items = items.combine_chunks() if isinstance(items, pa.ChunkedArray) else items
        return cls(items, sizes_to_offsets(pc.list_value_length(lists).to_numpy()))

    def sizes(self) -> np.ndarray:
        """Return the number of items in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each item."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` items that fits within one row."""
        return np.flatnonzero(
            np.arange(len(self.items)) + width
            <= np.repeat(self.offsets[1:], self.sizes())
        )

    def totals(self, values: ArrayLike, dtype: type = np.int64) -> np.ndarray:
        """Sum ``values`` by row, given one scalar or vector per item."""
        values = np.asarray(values)
        non_empty = self.sizes() > 0
        sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
        sums[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def where(self, mask: ArrayLike) -> "Ragged":
        """Filter items by a boolean mask, preserving all rows."""
        mask = np.asarray(mask)
        items = (
            self.items[mask]
            if isinstance(self.items, np.ndarray)
            else self.items.filter(mask)
        )
        return Ragged(items, sizes_to_offsets(self.totals(mask)))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.items)


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_words(texts: pa.Array) -> Ragged:
    """Split each text into words on ASCII whitespace."""
    tokens = Ragged.of(pc.ascii_split_whitespace(texts))
    return tokens.where(pc.not_equal(tokens.items, ""))


def split_letters(texts: pa.Array) -> Ragged:
    """Return each text's letters as lowercase code points, with a single 0 between words and at each end.

    Combining marks are treated as letters. Any other non-letter is a word separator.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    lowercase_lookup = np.zeros(len(counts), np.uint64)
    for code_point in np.flatnonzero(counts):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    characters = Ragged(
        lowercase_lookup.take(code_points),
        sizes_to_offsets([len(text) for text in padded]),
    )
    mask = characters.items != 0
    mask[1:] |= characters.items[:-1] != 0
    mask[characters.offsets[:-1]] = True
    return characters.where(mask)


def factorize_values(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning their integer codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of the positions covered by any window ``[start, start + width)``, clipped to ``[0, length)``."""
    start_counts = np.bincount(np.clip(starts, 0, length), minlength=length + 1)
    end_counts = np.bincount(np.clip(starts + width, 0, length), minlength=length + 1)
    return np.cumsum(start_counts - end_counts)[:length] > 0


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split a batch into chunks of whole texts, each under ``max_bytes`` excluding its last text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def annotate(
    documents: DataFrame,
    annotator: Callable[[pa.Array], Mapping[str, ArrayLike]],
    schema: str,
) -> DataFrame:
    """Add the columns that ``annotator`` computes for each chunk of texts. Only the text column leaves the JVM."""
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def annotate_chunk(texts: pa.Array) -> pa.Array:
        columns = annotator(texts)
        return pa.StructArray.from_arrays(
            [pa.array(columns[f.name], f.type) for f in fields], fields=fields
        )

    @arrow_udf(output_schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [annotate_chunk(texts[chunk]) for chunk in iter_chunks(texts)]
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return with_struct_fields(
        documents, annotate_udf.asNondeterministic()(sanitize_text())
    )
