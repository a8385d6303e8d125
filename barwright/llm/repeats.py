"""Substring deduplication using fixed-size blocks as anchors.

Documents are indexed as non-overlapping blocks of half a window, so every window contains a full block.

1. Probe. Each shard hashes its blocks and its block-length sliding windows, and hash-partitions them into buckets.
   Each bucket returns the blocks that have a match. The hashes are short because false positives are harmless.
2. Extend. Shards expand each hit into the full windows around it, and buckets find each window's minimum document
   id. Windows are compared by 128-bit fingerprint and hits are never joined pairwise, so a passage that appears in
   a million documents causes no quadratic blowup.
3. Cut. Overlapping duplicate windows are merged into maximal spans and removed.

A shard emits each distinct hash at most twice, so frequent passages do not cause bucket skew.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barwright.llm.columns import flatten_struct
from barwright.llm.shards import stage_shards
from barwright.llm.texts import (
    Ragged,
    window_coverage_mask,
    factorize_values,
    sizes_to_offsets,
    mix_bits,
    split_words,
)

_PROBES_SCHEMA = "shard long, bucket long, blocks array<int>, probes array<int>"
_HITS_SCHEMA = "shard long, anchors array<long>"
_WINDOWS_SCHEMA = (
    "shard long, bucket long, high array<long>, low array<long>, starts array<int>, first_docs array<long>, "
    "shared array<boolean>"
)
_REPEATS_SCHEMA = "shard long, starts array<int>, first_docs array<long>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, stop: long>>"


def deduplicate_substrings(
    documents: DataFrame, window: int = 13, shard_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears in a document with a smaller id.

    ``text`` is replaced by the remaining words, joined by single spaces. ``n_words`` and ``n_removed`` count the
    original and removed words. ``repeats`` lists the maximal removed spans as zero-based, end-exclusive word offsets.

    Duplicates are detected on the original input, not the deduplicated output. Rows with the same ``doc_id`` are not
    deduplicated against each other. Rows with a null ``doc_id`` are kept but excluded from matching.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    shards = stage_shards(documents, shard_bytes, _with_sizes, "text string, size int")
    total_bytes = shards.agg(F.sum("size")).first()[0] or 1
    search = _DuplicateSearch(
        window, block=(window + 1) // 2, buckets=math.ceil(total_bytes / shard_bytes)
    )
    texts = shards.select(
        "shard",
        "slot",
        col("carried.doc_id").cast("long").alias("doc_id"),
        "text",
        "carried",
    )

    probes = (
        texts.drop("carried")
        .groupBy("shard")
        .applyInArrow(lambda shard: search.probes(shard), _PROBES_SCHEMA)
    )
    hits = probes.groupBy("bucket").applyInArrow(_find_anchor_hits, _HITS_SCHEMA)
    windows = _cogroup_with_shards(
        hits, texts.drop("carried"), search.extend, _WINDOWS_SCHEMA
    )
    duplicates = windows.groupBy("bucket").applyInArrow(
        _find_duplicate_windows, _REPEATS_SCHEMA
    )
    result_schema = StructType(
        [shards.schema["carried"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return flatten_struct(
        _cogroup_with_shards(duplicates, texts, search.cut, result_schema), "carried"
    )


def _with_sizes(texts: pa.ChunkedArray) -> dict[str, pa.ChunkedArray]:
    return {"text": texts, "size": pc.binary_length(texts)}


def _cogroup_with_shards(
    matches: DataFrame, shards: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    cogrouped = shards.groupBy("shard").cogroup(matches.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, shard_matches: func(shard, shard_matches), schema
    )


class _Shard:
    """A shard's words in storage order, each with a 128-bit hash split into two 64-bit halves."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("slot")
        self.words = split_words(self.rows["text"].combine_chunks())
        codes, vocabulary = factorize_values(self.words.items)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
        )
        self._halves = [
            half.take(codes) for half in np.frombuffer(digests, "<u8").reshape(-1, 2).T
        ]

    def starts(self, width: int) -> np.ndarray:
        """Return the start offsets of ``width``-word windows that lie within one document with a non-null id."""
        starts = self.words.window_starts(width)
        return starts[self.per_word(np.asarray(self.rows["doc_id"].is_valid()))[starts]]

    def per_word(self, doc_values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once for each of its words."""
        return np.repeat(doc_values, self.words.sizes())

    def doc_ids(self, starts: np.ndarray) -> np.ndarray:
        """Return the document id at each word offset."""
        return self.per_word(self.rows["doc_id"].fill_null(0).to_numpy())[starts]

    def hashes(self, starts: np.ndarray, width: int, half: int = 0) -> np.ndarray:
        """Compute one 64-bit half of the fingerprint of the ``width``-word window at each start offset."""
        word_hashes = self._halves[half]
        window_hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
        for offset, weight in enumerate(
            mix_bits(np.arange(1, width + 1, dtype=np.uint64) + half * width) | 1
        ):
            window_hashes += word_hashes[offset : offset + len(window_hashes)] * weight
        return window_hashes[starts].view(np.int64)

    def letters(self, buckets: np.ndarray, **columns: pa.Array) -> pa.Table:
        """Build a table with one row per destination bucket, tagged with this shard's id."""
        return pa.table(
            {
                "shard": np.full(len(buckets), self.rows["shard"][0].as_py()),
                "bucket": buckets,
                **columns,
            }
        )


class _DuplicateSearch(NamedTuple):
    """The three per-shard deduplication steps: probe, extend and cut."""

    window: int
    block: int
    buckets: int

    def anchors(self, shard: _Shard, starts: np.ndarray) -> np.ndarray:
        """Return the key of each block-length window: the bucket id in the high bits, followed by 32 hash bits."""
        return shard.hashes(starts, self.block) % (self.buckets << 32)

    def probes(self, rows: pa.Table) -> pa.Table:
        """Group the hashes of the shard's aligned blocks and unaligned sliding windows by bucket.

        A block duplicated within the shard is emitted twice so that it registers as a hit.
        """
        shard = _Shard(rows)
        starts = shard.starts(self.block)
        keys = self.anchors(shard, starts)
        is_aligned = (
            starts - shard.per_word(shard.words.offsets[:-1])[starts]
        ) % self.block == 0
        buckets = _sort_and_cap_duplicates(keys >> 32, 1)

        def group_by_bucket(sorted_keys: np.ndarray) -> pa.Array:
            offsets = np.append(
                np.searchsorted(sorted_keys, buckets << 32), len(sorted_keys)
            )
            return Ragged(sorted_keys.astype(np.int32), offsets).to_arrow()

        blocks = _sort_and_cap_duplicates(keys[is_aligned], 2)
        probes = _sort_and_cap_duplicates(keys[~is_aligned], 1)
        return shard.letters(
            buckets, blocks=group_by_bucket(blocks), probes=group_by_bucket(probes)
        )

    def extend(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Expand hits into distinct full windows, grouped by bucket, each with its minimum doc id in this shard."""
        shard = _Shard(rows)
        probe_starts, starts = shard.starts(self.block), shard.starts(self.window)
        hit_starts = probe_starts[
            np.asarray(
                pc.is_in(
                    self.anchors(shard, probe_starts), Ragged.of(hits["anchors"]).items
                )
            )
        ]
        max_shift = self.window - self.block
        starts = starts[
            window_coverage_mask(
                hit_starts - max_shift, max_shift + 1, len(shard.words.items)
            )[starts]
        ]

        high, low = (shard.hashes(starts, self.window, half) for half in (0, 1))
        codes, min_doc_ids, max_doc_ids = _doc_id_ranges(
            high, low, shard.doc_ids(starts)
        )
        unique_idx = np.unique(codes, return_index=True)[1]
        unique_idx = unique_idx[
            np.argsort(high[unique_idx] % self.buckets, kind="stable")
        ]
        buckets, sizes = np.unique(high[unique_idx] % self.buckets, return_counts=True)
        columns = {
            "high": high,
            "low": low,
            "starts": starts.astype(np.int32),
            "first_docs": min_doc_ids,
            "shared": min_doc_ids < max_doc_ids,
        }
        list_columns = {
            name: Ragged(values[unique_idx], sizes_to_offsets(sizes)).to_arrow()
            for name, values in columns.items()
        }
        return shard.letters(buckets, **list_columns)

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove windows from the shard's documents that also appear in a document with a smaller id."""
        shard = _Shard(rows)
        words = shard.words
        starts = shard.starts(self.window)
        fingerprints = _pack_fingerprints(
            *(shard.hashes(starts, self.window, half) for half in (0, 1))
        )
        duplicate_fingerprints = fingerprints.take(
            np.searchsorted(starts, _flatten_lists(duplicates["starts"]))
        )
        min_doc_ids = Ragged.of(duplicates["first_docs"]).items.take(
            pc.index_in(fingerprints, duplicate_fingerprints)
        )
        is_duplicate = np.asarray(
            pc.less(min_doc_ids, shard.doc_ids(starts)).fill_null(False)
        )
        removal_mask = window_coverage_mask(
            starts[is_duplicate], self.window, len(words.items)
        )
        return pa.table(
            {
                "carried": shard.rows["carried"],
                "text": pc.binary_join(words.where(~removal_mask).to_arrow(), " "),
                "n_words": words.sizes(),
                "n_removed": words.totals(removal_mask),
                "repeats": _marked_spans(words, removal_mask),
            }
        )


def _find_anchor_hits(bucket: pa.Table) -> pa.Table:
    """Probe a bucket's block index and return the matching anchor keys for each shard."""
    block_hashes, counts = np.unique(
        _flatten_lists(bucket["blocks"]), return_counts=True
    )
    probes = Ragged.of(bucket["probes"])
    probes = probes.where(pc.is_in(probes.items, pa.array(block_hashes)))
    blocks = Ragged.of(bucket["blocks"])
    blocks = blocks.where(
        pc.is_in(
            blocks.items,
            pa.concat_arrays([probes.items, pa.array(block_hashes[counts > 1])]),
        )
    )

    def build_hits_table(hits: Ragged) -> pa.Table:
        keys = hits.items.to_numpy().view(np.uint32).astype(np.int64) | (
            bucket["bucket"][0].as_py() << 32
        )
        anchors = Ragged(keys, hits.offsets).to_arrow()
        return pa.table({"shard": bucket["shard"], "anchors": anchors}).filter(
            hits.sizes() > 0
        )

    return pa.concat_tables([build_hits_table(blocks), build_hits_table(probes)])


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Return each shard's duplicate windows with their global minimum document ids."""
    local_min_ids = _flatten_lists(bucket["first_docs"])
    _, global_min_ids, _ = _doc_id_ranges(
        _flatten_lists(bucket["high"]), _flatten_lists(bucket["low"]), local_min_ids
    )
    is_duplicate = (global_min_ids < local_min_ids) | _flatten_lists(bucket["shared"])
    starts = Ragged.of(bucket["starts"]).where(is_duplicate)
    columns = {
        "starts": starts.to_arrow(),
        "first_docs": Ragged(global_min_ids[is_duplicate], starts.offsets).to_arrow(),
    }
    return pa.table({"shard": bucket["shard"], **columns}).filter(starts.sizes() > 0)


def _doc_id_ranges(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group windows by fingerprint and return each window's group code and the group's min and max document ids."""
    codes, distinct = factorize_values(_pack_fingerprints(high, low))
    min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    max_doc_ids = np.full(len(distinct), np.iinfo(np.int64).min)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    np.maximum.at(max_doc_ids, codes, doc_ids)
    return codes, min_doc_ids[codes], max_doc_ids[codes]


def _pack_fingerprints(high: np.ndarray, low: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(16),
        len(high),
        [None, pa.py_buffer(np.column_stack([high, low]).ravel())],
    )


def _marked_spans(words: Ragged, mask: np.ndarray) -> pa.Array:
    """Convert a boolean word mask into maximal contiguous spans for each document."""
    is_continuation = np.concatenate([[False], mask]) & np.concatenate([mask, [False]])
    is_continuation[words.offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    stops = np.flatnonzero(mask & ~is_continuation[1:]) + 1
    offsets = np.searchsorted(starts, words.offsets)
    doc_starts = np.repeat(words.offsets[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    return Ragged(spans, offsets).to_arrow()


def _sort_and_cap_duplicates(keys: np.ndarray, max_copies: int) -> np.ndarray:
    """Sort the keys, keeping at most ``max_copies`` of each."""
    keys, keep = np.sort(keys), np.ones(len(keys), bool)
    keep[max_copies:] = keys[max_copies:] != keys[:-max_copies]
    return keys[keep]


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(Ragged.of(lists).items)
