"""SimHash near-duplicate detection using a grid join on segment popcounts.

Each fingerprint is split into segments, whose popcounts are the coordinates of a point on an integer grid.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. Replicating points to the cells within half the maximum distance
therefore lets an equi-join find all candidate pairs, which are then filtered by exact Hamming distance.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from barwright.llm.columns import pack_other_columns, flatten_struct
from barwright.llm.components import connected_components, salted_lookup
from barwright.llm.texts import annotate, sizes_to_offsets, split_words
from barwright.sources.scratch import materialize

SHINGLE_SEED = 42


def add_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by a single space. Repeated
    shingles count every time. A text with fewer words is one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    return annotate(
        documents, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return the pairs ``a < b`` within Hamming distance ``max_distance``, given distinct ``fingerprint`` values.

    Smaller segments give a finer grid. With 2 bits, about 1 in 10^10 pairs of unrelated fingerprints collide in
    a cell. With 4 bits, a third fewer rows are shuffled, but the collision rate rises to 1 in 10^6.
    """
    if max_distance < 0 or segment_bits not in (2, 4, 8, 16):
        raise ValueError(
            "The distance cannot be negative, and a segment has 2, 4, 8 or 16 bits"
        )
    points = fingerprints.select(
        "fingerprint", _grid_point(col("fingerprint"), segment_bits).alias("cell")
    )
    left = _replicate_to_neighbours(
        points, (max_distance + 1) // 2, segment_bits
    ).withColumnRenamed("fingerprint", "a")
    right = _replicate_to_neighbours(
        points, max_distance // 2, segment_bits
    ).withColumnRenamed("fingerprint", "b")
    is_match = (col("a") < col("b")) & (
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might choose a broadcast join.
    return (
        left.join(right.hint("merge"), "cell")
        .where(is_match)
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning only ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within ``max_distance`` bits share an edge, and ``component_id`` is the minimum ``doc_id`` in the
    connected component. Texts with no words all have fingerprint 0 and fall in one group. Sharing a ``doc_id`` does
    not connect rows, and ``component_id`` is null only if every ``doc_id`` in the group is null.
    """
    fingerprints_df, roots_df = _group_fingerprints(
        documents, shingle_words, max_distance
    )
    component_ids_df = roots_df.groupBy("root").agg(
        F.min("first_row.doc_id").alias("component_id")
    )
    components_df = salted_lookup(
        roots_df.drop("first_row"), component_ids_df, "root", spread_by="fingerprint"
    )
    labelled_df = salted_lookup(
        fingerprints_df, components_df, "fingerprint", spread_by="row_hash"
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum ``doc_id``, unchanged, from each group of ``near_duplicate_groups``.

    Null ids sort last. Ties are broken by row hash, and identical rows are deduplicated.
    """
    _, roots_df = _group_fingerprints(documents, shingle_words, max_distance)
    canonical_keys_df = (
        roots_df.groupBy("root")
        .agg(_row_key_string(F.min("first_row")))
        .select("row")
        .distinct()
    )
    keyed_df = documents.select(
        _row_key_string(_row_key(_row_hash(documents))),
        pack_other_columns(documents).alias("carried"),
    )
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not create a hot key.
    deduped_df = keyed_df.withColumn(
        "copy", row_number().over(Window.partitionBy("row").orderBy("row"))
    ).where("copy = 1")
    # Use an inner join: Spark would push a semi-join below the window and shuffle the text twice.
    return flatten_struct(
        deduped_df.join(canonical_keys_df, "row").select("carried"), "carried"
    )


def _group_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and each distinct fingerprint with its minimum row key and component root."""
    texts = documents.select("doc_id", "text", _row_hash(documents).alias("row_hash"))
    fingerprints_df = materialize(add_fingerprints(texts, shingle_words).drop("text"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(_row_key(col("row_hash"))).alias("first_row")
        )
    )
    components_df = connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    roots_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return fingerprints_df, materialize(roots_df)


def _row_hash(documents: DataFrame) -> Column:
    return xxhash64(
        "text", isnull("text"), to_json(pack_other_columns(documents, "text"))
    )


def _row_key(row_hash: Column) -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("doc_id"),
        row_hash.alias("row_hash"),
    )


def _row_key_string(key: Column) -> Column:
    """Serialise a row key as a string. Joining on a materialised struct would add a cast and lose the partitioning."""
    return concat_ws(":", key.row_hash, key.doc_id).alias("row")


def _grid_point(fingerprint: Column, segment_bits: int) -> Column:
    """Pack each segment's popcount into a long, at that segment's bit offset."""
    point = lit(0).cast("long")
    segment_mask = (1 << segment_bits) - 1
    for shift in range(0, 64, segment_bits):
        popcount = bit_count(
            shiftrightunsigned(fingerprint, shift).bitwiseAND(segment_mask)
        )
        point = point.bitwiseOR(shiftleft(popcount.cast("long"), shift))
    return point


def _replicate_to_neighbours(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Replicate each point to every cell within Manhattan distance ``radius``."""

    def with_neighbours(cell: Column) -> Column:
        neighbours = []
        for shift in range(0, 64, segment_bits):
            popcount = shiftrightunsigned(cell, shift).bitwiseAND(
                (1 << segment_bits) - 1
            )
            for new_popcount in (
                greatest(popcount - 1, lit(0)),
                least(popcount + 1, lit(segment_bits)),
            ):
                neighbours.append(
                    cell.bitwiseXOR(shiftleft(popcount.bitwiseXOR(new_popcount), shift))
                )
        return array(cell, *neighbours)

    cells = array(col("cell"))
    for _ in range(radius):
        cells = array_distinct(flatten(transform(cells, with_neighbours)))
    return points.select("fingerprint", explode(cells).alias("cell"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    normalised_texts = (
        pc.binary_join(words.to_arrow(), " ").cast(pa.binary()).to_pylist()
    )
    word_offsets = sizes_to_offsets(pc.binary_length(words.items).to_numpy() + 1)
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    digest = xxhash.xxh64_digest
    for row in np.flatnonzero(words.sizes()):
        offsets = word_offsets[words.offsets[row] : words.offsets[row + 1] + 1]
        width, text = min(shingle_words, len(offsets) - 1), normalised_texts[row]
        spans = zip(
            (offsets[:-width] - offsets[0]).tolist(),
            (offsets[width:] - offsets[0] - 1).tolist(),
            strict=True,
        )
        hashes = b"".join(
            [digest(text[start:stop], SHINGLE_SEED) for start, stop in spans]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        fingerprint_bits[row] = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return {"fingerprint": np.packbits(fingerprint_bits).view(">i8").astype(np.int64)}
