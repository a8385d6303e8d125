"""Lattice-based word segmentation: enumerate substrings, join them to the piece table, and run Viterbi decoding.

For a unigram model, the best path has the highest total score. A BPE model's scores are merge priorities, so
maximizing their sum does not reproduce its output. Its lattice therefore also constrains transitions: a
piece may follow another only if applying BPE to their characters yields exactly those two pieces. Exactly one
path through a word satisfies this constraint at every step, and it is the BPE segmentation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    exists,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from barwright.llm.columns import complex_literal, let
from barwright.llm.piece_model import PIECE_SCHEMA, PieceModel
from barwright.sources.scratch import create_summary_df

_PATH_SCHEMA = "struct<score: float, ids: array<int>, tail: array<float>>"


def segment_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` for each normalised, non-empty ``word``. Input rows must be distinct.

    No shuffle is needed if the input is partitioned by one of its columns. An out-of-vocabulary character maps to
    its UTF-8 bytes, or to the unknown piece if the model has no byte fallback. Ties go to the path with
    the longer last piece.
    """
    lattices_df = (
        _build_edges(words_df, model)
        .groupBy(*words_df.columns)
        .agg(collect_list("edge").alias("edges"))
    )
    return lattices_df.select(
        *words_df.columns, _viterbi(col("word"), col("edges"), model).alias("ids")
    )


def _build_edges(words_df: DataFrame, model: PieceModel) -> DataFrame:
    start, stop = col("start"), col("stop")
    substrings_df = (
        words_df.withColumn("stop", explode_outer(sequence(lit(1), length("word"))))
        .withColumn(
            "start",
            explode_outer(
                sequence(greatest(stop - model.longest_piece, lit(0)), stop - 1)
            ),
        )
        .withColumn("piece", substring("word", start + 1, stop - start))
    )
    pieces_df = create_summary_df(words_df.sparkSession, model.pieces, PIECE_SCHEMA)
    candidates_df = substrings_df.join(broadcast(pieces_df), "piece", "left").where(
        col("id").isNotNull() | (stop == start + 1)
    )
    no_merge_scores = array(lit(float("-inf")).cast("float"))
    edge = struct(
        stop,
        start,
        "id",
        coalesce("score", lit(model.unknown_score).cast("float")).alias("score"),
        coalesce(start + col("seam"), lit(-1)).alias("seam"),
        coalesce("head", no_merge_scores).alias("head"),
        coalesce("tail", no_merge_scores).alias("tail"),
    )
    return candidates_df.select(*words_df.columns, edge.alias("edge"))


def _viterbi(word: Column, edges: Column, model: PieceModel) -> Column:
    """Return the piece IDs of the best path by folding over the edges in order of end position.

    Element ``n`` of the accumulator is the best path through the first ``n`` characters.
    """

    def decode(merges_by_boundary: Column) -> Column:
        def relax_edge(best_paths: Column, edge: Column) -> Column:
            path = best_paths[edge.start]
            current_best = get(best_paths, edge.stop)
            score = path.score + edge.score
            ids = when(edge.id.isNotNull(), array(edge.id)).otherwise(
                _fallback_ids(word, edge.stop, model)
            )
            candidate = struct(
                score.alias("score"),
                concat(path.ids, ids).alias("ids"),
                edge.tail.alias("tail"),
            )
            if model.merges:
                should_update = current_best.isNull() & _is_valid_transition(
                    path, edge, merges_by_boundary[edge.start]
                )
                return when(
                    should_update, concat(best_paths, array(candidate))
                ).otherwise(best_paths)
            should_update = current_best.isNull() | (score > current_best.score)
            return when(
                should_update,
                concat(F.slice(best_paths, 1, edge.stop), array(candidate)),
            ).otherwise(best_paths)

        initial_paths = complex_literal(
            [{"score": 0, "ids": [], "tail": []}], f"array<{_PATH_SCHEMA}>"
        )
        return aggregate(
            sort_array(edges),
            initial_paths,
            relax_edge,
            lambda acc: element_at(acc, -1).ids,
        )

    def group_by_boundary(merges: Column) -> Column:
        boundaries = sequence(lit(0), length(word) - 1)
        return transform(
            boundaries,
            lambda boundary: F.filter(merges, lambda merge: merge.seam == boundary),
        )

    return let(
        let(F.filter(edges, lambda edge: edge.seam > 0), group_by_boundary), decode
    )


def _is_valid_transition(path: Column, edge: Column, boundary_merges: Column) -> Column:
    """Check that no merge across the piece boundary takes priority over the merges that consume its operands.

    Ties go to the leftmost merge.
    """

    def takes_priority(merge: Column) -> Column:
        left_merge_score = get(path.tail, merge.seam - merge.start - 1)
        right_merge_score = get(edge.head, merge.stop - merge.seam - 1)
        return (
            (merge.score > left_merge_score) & (merge.score >= right_merge_score)
        ).eqNullSafe(True)

    # Exactly one edge into each position is valid. The single-character edge is tried last, so it needs no check.
    return (edge.stop == edge.start + 1) | ~exists(boundary_merges, takes_priority)


def _fallback_ids(word: Column, position: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return array(lit(model.unknown_id))
    byte_ids = complex_literal(model.byte_ids, "array<int>")
    hex_bytes = regexp_extract_all(F.hex(substring(word, position, 1)), lit(".."), 0)
    return transform(hex_bytes, lambda byte: byte_ids[conv(byte, 16, 10).cast("int")])
