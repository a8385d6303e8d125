"""SentencePiece encoding and decoding of a corpus.

Words are deduplicated before lattice segmentation. Documents are never shuffled: each shard dictionary-encodes
its texts against its own vocabulary, and only these vocabularies are shuffled to the segmentation stage and back,
bucketed by a hash of the word.
"""

import zlib
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    inline,
    isnotnull,
    sha2,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from barwright.llm.columns import flatten_struct, sanitize_text
from barwright.llm.lattice import segment_words
from barwright.llm.piece_model import PieceModel, WordSplitter
from barwright.llm.shards import source_partition_id, release_memory, stage_shards
from barwright.llm.texts import Ragged, sizes_to_offsets, iter_chunks

# Each word expands into dozens of lattice edges, so segmentation needs more tasks than a shuffle of the texts would.
BUCKETS_PER_PARTITION = 4

# Each word is segmented once per cohort of this many input partitions, which bounds the fan-out of each result.
PARTITIONS_PER_COHORT = 4_096

_TEXTS_PER_CHUNK = 256
_LOCAL_BUCKET = -1
_ENCODED_WORDS_SCHEMA = (
    "codes array<int>, word_buckets array<int>, long_words array<string>, "
    "word_lists array<struct<bucket: int, words: string>>"
)
_SEGMENTED_LISTS_SCHEMA = "home long, bucket int, ids array<int>, sizes array<int>"


def encode(
    documents: DataFrame,
    model: PieceModel,
    shard_bytes: int = 16 << 20,
    longest_word: int = 256,
    digest: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``piece_ids``, its SentencePiece ids without BOS and EOS tokens.

    Null or empty text yields no ids, and ``doc_id`` is not used. Lattice segmentation is quadratic in word length,
    so any run of more than ``longest_word`` characters with no word boundary is segmented locally in its shard by
    the ``sentencepiece`` package. The ids are the same either way.

    If ``digest`` is set, each row's ids are decoded again in the same task, and ``decoded_sha256`` is added.
    """
    buckets = BUCKETS_PER_PARTITION * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    encode_words = partial(
        _encode_and_bucket_words, model.word_splitter(), buckets, longest_word
    )
    shards = stage_shards(documents, shard_bytes, encode_words, _ENCODED_WORDS_SCHEMA)
    word_lists = shards.select(col("shard").alias("home"), inline("word_lists"))
    segmented_lists = _segment_word_lists(
        word_lists.repartitionById(buckets, "bucket"), model
    )
    serialized_model = model.without_normalization()
    collapse_id = None if model.byte_ids else model.unknown_id
    decoder = model.decoder()

    def encode_shard(shard: pa.Table, segmented: pa.Table) -> pa.Table:
        bucket_order = np.argsort(Ragged.of(shard["word_buckets"]).items, kind="stable")
        word_piece_ids = _resolve_word_piece_ids(
            shard, segmented.sort_by("bucket"), serialized_model
        ).take(np.argsort(bucket_order))
        id_chunks = [
            _concat_piece_ids(Ragged.of(batch["codes"]), word_piece_ids, collapse_id)
            for batch in shard.to_batches(_TEXTS_PER_CHUNK)
        ]
        encoded = {
            "carried": shard["carried"],
            "piece_ids": pa.chunked_array(id_chunks),
        }
        if digest:
            decoded = (text for chunk in id_chunks for text in decoder.texts(chunk))
            encoded["decoded_sha256"] = [
                sha256(text.encode()).hexdigest() for text in decoded
            ]
        release_memory()
        return pa.table(encoded)

    added_cols_ddl = (
        "piece_ids array<int>, decoded_sha256 string"
        if digest
        else "piece_ids array<int>"
    )
    schema = StructType([shards.schema["carried"], *StructType.fromDDL(added_cols_ddl)])
    texts_by_shard = shards.select(
        "shard", "carried", "codes", "word_buckets", "long_words"
    ).groupBy("shard")
    return flatten_struct(
        texts_by_shard.cogroup(segmented_lists.groupBy("home")).applyInArrow(
            encode_shard, schema
        ),
        "carried",
    )


def decode(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces decode to an empty string. A null or out-of-range id decodes as the unknown piece, and invalid
    UTF-8 bytes become U+FFFD. Decoding recovers the original text up to the model's normalisation, which
    always turns U+2581 into a space.
    """
    decoder = model.decoder()

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.array(decoder.texts(ids), pa.string())

    return when(isnotnull(piece_ids), decode_ids(coalesce(piece_ids, array())))


def encode_with_round_trip_check(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``encode`` and add ``n_pieces``, ``text_sha256`` and ``round_trip`` (whether the ids decode to the text)."""
    encoded = encode(
        documents.withColumn("text_sha256", sha2(sanitize_text(), 256)),
        model,
        digest=True,
    )
    round_trip = col("decoded_sha256") == col("text_sha256")
    return encoded.withColumns(
        {"n_pieces": size("piece_ids").cast("long"), "round_trip": round_trip}
    )


def _encode_and_bucket_words(
    splitter: WordSplitter, buckets: int, longest_word: int, texts: pa.ChunkedArray
) -> dict[str, pa.Array]:
    """Dictionary-encode each text's words and hash-bucket the vocabulary.

    The shard's first row also stores each code's bucket, the long words, and each bucket's words in code order.
    """
    codes, vocabulary = _dictionary_encode_words(splitter, texts)
    release_memory()
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    is_long = pc.utf8_length(vocabulary).to_numpy() > longest_word
    hashes = np.fromiter(map(zlib.crc32, word_bytes), np.int64)
    word_buckets = np.where(is_long, _LOCAL_BUCKET, hashes % buckets).astype(np.int32)
    bucket_ids, bucket_sizes = np.unique(word_buckets[~is_long], return_counts=True)
    words = Ragged(
        vocabulary.take(np.argsort(word_buckets, kind="stable")[is_long.sum() :]),
        sizes_to_offsets(bucket_sizes),
    )
    # Normalised text has no literal spaces, and a space-delimited string is half the size of an array of strings.
    word_lists = pa.StructArray.from_arrays(
        [pa.array(bucket_ids), pc.binary_join(words.to_arrow(), " ")],
        ["bucket", "words"],
    )

    def pack_into_first_row(items: pa.Array | np.ndarray) -> pa.Array:
        return Ragged(items, np.append(0, np.full(len(texts), len(items)))).to_arrow()

    shard_cols = {
        "word_buckets": word_buckets,
        "long_words": vocabulary.filter(is_long),
        "word_lists": word_lists,
    }
    return {"codes": codes.to_arrow()} | {
        name: pack_into_first_row(items) for name, items in shard_cols.items()
    }


def _dictionary_encode_words(
    splitter: WordSplitter, texts: pa.ChunkedArray
) -> tuple[Ragged, pa.Array]:
    chunks = [splitter.split(texts[chunk_slice]) for chunk_slice in iter_chunks(texts)]
    encoded = pc.dictionary_encode(
        pa.chunked_array([chunk.items for chunk in chunks])
    ).combine_chunks()
    return (
        Ragged(
            encoded.indices,
            sizes_to_offsets(np.concatenate([chunk.sizes() for chunk in chunks])),
        ),
        encoded.dictionary,
    )


def _segment_word_lists(lists: DataFrame, model: PieceModel) -> DataFrame:
    """Segment each word list into flattened piece ``ids``, with the piece count of each word in ``sizes``."""
    # Derive this after the shuffle so that both cogroup sides need the same columns and Spark reuses the exchange.
    lists = lists.withColumn(
        "cohort", (source_partition_id(col("home")) / PARTITIONS_PER_COHORT).cast("int")
    )
    group_keys = ("bucket", "cohort")
    # Spark groups the edges by sorting, which is fast only if the leading sort key distinguishes words.
    words = lists.select(
        explode_outer(split("words", " ")).alias("word"), *group_keys
    ).distinct()
    # Re-alias the columns to avoid ambiguous references, since they share lineage with ``lists``.
    segmented = segment_words(words, model).toDF(*words.columns, "ids")
    return (
        lists.groupBy(*group_keys)
        .cogroup(segmented.groupBy(*group_keys))
        .applyInArrow(_pack_segmented_lists, _SEGMENTED_LISTS_SCHEMA)
    )


def _pack_segmented_lists(lists: pa.Table, segmented: pa.Table) -> pa.Table:
    words = Ragged.of(pc.split_pattern(lists["words"], " "))
    ids_by_word = Ragged.of(
        segmented["ids"].take(pc.index_in(words.items, segmented["word"]))
    )
    ids = Ragged(ids_by_word.items, ids_by_word.offsets[words.offsets]).to_arrow()
    sizes = Ragged(ids_by_word.sizes().astype(np.int32), words.offsets).to_arrow()
    return pa.table(
        {"home": lists["home"], "bucket": lists["bucket"], "ids": ids, "sizes": sizes}
    )


def _resolve_word_piece_ids(
    shard: pa.Table, segmented: pa.Table, serialized_model: bytes
) -> pa.Array:
    """Return the piece ids of each word in a shard: locally encoded long words first, then those in ``segmented``."""
    ids, sizes = (Ragged.of(segmented[column]).items for column in ("ids", "sizes"))
    lattice_ids = Ragged(ids, sizes_to_offsets(sizes)).to_arrow()
    long_words = Ragged.of(shard["long_words"]).items.to_pylist()
    if not long_words:
        return lattice_ids
    long_word_ids = SentencePieceProcessor(model_proto=serialized_model).encode(
        long_words, num_threads=1
    )
    return pa.concat_arrays([pa.array(long_word_ids, lattice_ids.type), lattice_ids])


def _concat_piece_ids(
    codes: Ragged, word_piece_ids: pa.Array, collapse_id: int | None
) -> pa.Array:
    """Concatenate the piece ids of each text's words, collapsing each run of ``collapse_id`` into one."""
    ids_by_word = Ragged.of(word_piece_ids.take(codes.items))
    ids_by_text = Ragged(
        ids_by_word.items.to_numpy(), ids_by_word.offsets[codes.offsets]
    )
    if collapse_id is not None:
        pair_starts = ids_by_text.window_starts(2)
        keep_mask = np.ones(len(ids_by_text.items), bool)
        keep_mask[pair_starts + 1] = (ids_by_text.items[pair_starts] != collapse_id) | (
            ids_by_text.items[pair_starts + 1] != collapse_id
        )
        ids_by_text = ids_by_text.where(keep_mask)
    return ids_by_text.to_arrow()
