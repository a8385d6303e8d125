"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are interleaved by bit
position, so ANDing the masks at an n-gram's positions gives the bitmask of all languages that contain it. The
predicted language is the one with the highest hit rate after correcting for false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, explode, expr, shiftright

from barwright.llm.columns import complex_literal, sanitize_text
from barwright.llm.sampling import sample_classes
from barwright.llm.texts import Ragged, annotate, iter_chunks, mix_bits, split_letters
from barwright.sources.scratch import materialize, staging_scope

UNDETERMINED = "und"

# Cap the total size of the filters because they are broadcast.
MAX_FILTER_BYTES = 256 << 20


@dataclass(frozen=True)
class BloomFilterSettings:
    """Sizing and training settings for the Bloom filters.

    Training samples about ``texts_per_language`` labelled texts per language. Labelled texts can quote other
    languages, so an n-gram is added to a filter only if its relative frequency in that language is at least
    ``least_relative_use`` times its highest relative frequency in any language.
    """

    orders: Sequence[int] = (2, 4)
    cell_bits: int = 21
    hashes: int = 3
    texts_per_language: int = 5_000
    least_relative_use: float = 0.25


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``n % 8`` of ``slices[n // 8, i]`` is bit ``i`` of ``languages[n]``'s filter."""

    languages: Sequence[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    settings: BloomFilterSettings

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        letters = split_letters(texts)
        bin_offsets = letters.owners() << 8
        # A histogram of mask byte values gives the hit counts for a slice's eight languages in one pass.
        mask_histograms = np.zeros((len(self.slices), len(texts) << 8))
        for starts, ngram_hashes in _hash_ngrams(letters, self.settings.orders):
            positions = _bloom_positions(ngram_hashes, self.settings)
            for histogram, masks in zip(mask_histograms, self.slices, strict=True):
                hit_masks = np.bitwise_and.reduce(
                    [masks.take(position) for position in positions]
                )
                histogram += np.bincount(
                    bin_offsets[starts] + hit_masks, minlength=len(histogram)
                )
        text_histograms = mask_histograms.reshape(len(self.slices), len(texts), 256)
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.hstack(list(text_histograms @ bits))[:, : len(self.languages)]
        hit_rates = hits / np.maximum(text_histograms[0].sum(axis=1, keepdims=True), 1)
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def identify(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the output columns of ``identify_languages`` for a batch of texts."""
        scores = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            scores[:, :-2] = self.shares(texts)
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        predictions = np.array([*self.languages, UNDETERMINED], object)[
            np.where(has_letter, scores.argmax(axis=1), -1)
        ]
        second_score, top_score = np.sort(scores, axis=1)[:, -2:].T * has_letter
        return {
            "lang_pred": predictions,
            "score": top_score,
            "margin": top_score - second_score,
        }


def fit_language_filters(
    labelled_df: DataFrame, settings: BloomFilterSettings = BloomFilterSettings()
) -> LanguageFilters:
    """Build a Bloom filter for each non-null ``lang`` in the labelled documents."""
    sample = sample_classes(labelled_df, "lang", settings.texts_per_language)
    num_languages = len(sample.classes)
    num_bits = 1 << settings.cell_bits
    if num_bits < 64 or num_languages * num_bits // 8 > MAX_FILTER_BYTES:
        raise ValueError(
            f"Filters need at least 64 cells each, and at most {MAX_FILTER_BYTES} bytes together"
        )
    texts_df = sample.rows.select("label", sanitize_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_ngrams, settings.orders), "label int, gram long, uses long"
    )
    with staging_scope():
        counts_df = materialize(
            partial_counts_df.groupBy("label", "gram").agg(F.sum("uses").alias("uses"))
        )
        bitsets = _build_filter_bitsets(
            _select_typical_ngrams(counts_df, num_languages, settings), settings
        ).toArrow()

    words = np.zeros((num_languages, num_bits // 64), "<i8")
    words[bitsets["label"].to_numpy(), bitsets["word"].to_numpy()] = bitsets[
        "bits"
    ].to_numpy()
    slices = np.zeros((-(-num_languages // 8), num_bits), np.uint8)
    fill_ratios = np.zeros(num_languages)
    for label, language_words in enumerate(words):
        bits = np.unpackbits(language_words.view(np.uint8), bitorder="little")
        slices[label // 8] |= bits << (label % 8)
        fill_ratios[label] = bits.mean()
    return LanguageFilters(
        sample.classes, slices, fill_ratios**settings.hashes, settings
    )


def identify_languages(documents_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and its ``margin`` over the runner-up, using only the text.

    The score is the fraction of the text's n-grams found in the language. Texts with no letters get ``und`` with
    score 0, as do all texts if no languages were fitted. Ties go to the language with more labelled rows,
    then to the first by name.
    """
    broadcast_slices = documents_df.sparkSession.sparkContext.broadcast(filters.slices)
    metadata = replace(filters, slices=None)

    def identify_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return replace(metadata, slices=broadcast_slices.value).identify(texts)

    return annotate(
        documents_df, identify_batch, "lang_pred string, score double, margin double"
    )


def _hash_ngrams(
    letters: Ragged, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets and hashes of the n-grams of each order."""
    rolling_hashes = np.ones(len(letters.items) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
            + letters.items[order - 1 :]
        )
        if order in orders:
            starts = letters.window_starts(order)
            yield starts, mix_bits(rolling_hashes[starts]).view(np.int64)


def _bloom_positions(
    ngram_hashes: np.ndarray, settings: BloomFilterSettings
) -> list[np.ndarray]:
    """Return each n-gram's bit positions, using double hashing on the two halves of its hash."""
    stride = (ngram_hashes >> 32) | 1
    position_mask = (1 << settings.cell_bits) - 1
    return [(ngram_hashes + i * stride) & position_mask for i in range(settings.hashes)]


def _build_filter_bitsets(
    ngrams_df: DataFrame, settings: BloomFilterSettings
) -> DataFrame:
    """Build each language's filter as 64-bit words. Bit positions must match ``_bloom_positions``."""
    position_mask = (1 << settings.cell_bits) - 1
    base = col("gram").bitwiseAND(position_mask)
    stride = shiftright("gram", 32).bitwiseOR(1)
    positions = array(
        *((base + i * stride).bitwiseAND(position_mask) for i in range(settings.hashes))
    )
    return (
        ngrams_df.select("label", explode(positions).alias("cell"))
        .groupBy("label", shiftright("cell", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(cell % 64))")).alias("bits"))
    )


def _count_ngrams(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            texts = batch["text"].filter(labels == label)
            for chunk in iter_chunks(texts, 1 << 20):
                for _, ngram_hashes in _hash_ngrams(
                    split_letters(texts[chunk]), orders
                ):
                    distinct, counts = np.unique(ngram_hashes, return_counts=True)
                    yield pa.record_batch(
                        {
                            "label": np.full(len(counts), label),
                            "gram": distinct,
                            "uses": counts,
                        }
                    )


def _select_typical_ngrams(
    counts_df: DataFrame, num_languages: int, settings: BloomFilterSettings
) -> DataFrame:
    totals = dict(counts_df.groupBy("label").agg(F.sum("uses")).collect())
    total = complex_literal(
        [totals.get(label, 1) for label in range(num_languages)], "array<long>"
    )[col("label")]
    rates_df = counts_df.withColumn("rate", col("uses") / total)
    rates_df = rates_df.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    return rates_df.where(col("rate") >= settings.least_relative_use * col("top_rate"))
