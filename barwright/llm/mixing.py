"""Mixing a corpus to target weights of domains and sources, with built-in functions only.

A document belongs wholly to its source, and to each domain with the probability that a classifier gives it. Drawn
at a rate, it adds rate x tokens x membership to the expected token total of each of these groups. Projected
gradient descent finds the non-negative rates that minimise the squared gaps between those totals and their targets.

Texts are read once, by ``classify``. Any number of mixes can then be fitted to the table that it stores.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barwright.llm.columns import (
    complex_literal,
    let,
    unique_column_name,
    uniform,
    sanitize_text,
    tokenize_words,
)
from barwright.llm.domains import DomainClassifier
from barwright.sources.scratch import StagingSlot, materialize

# Each source with a target is a column of every pass, so their number is bounded.
MAX_SOURCES = 256

# Memberships are rounded to so many digits. Documents that then agree share one row in the fit.
MEMBERSHIP_DIGITS = 3

CELLS_PER_TASK = 200_000


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``size`` times the input's tokens, and no document is drawn more than ``max_rate`` times.

    The fit ends when every total is on its target, give or take ``tolerance`` times the group's tokens; when a pass
    moves none by even a twentieth of that; or after ``max_passes``.
    """

    size: float = 1.0
    max_rate: float = 8.0
    tolerance: float = 1e-3
    max_passes: int = 200
    seed: int = 0


class ClassifiedCorpus(NamedTuple):
    """Documents in the shared folder, and the domains that their ``posteriors`` stand for."""

    documents: DataFrame
    domains: Sequence[str]


class GroupTotal(NamedTuple):
    """The tokens of a domain or source: in the input, asked for, and expected in the mix."""

    kind: str
    name: str | None
    found: float
    target: float
    expected: float


class MixResult(NamedTuple):
    """The rated documents, and how well they meet each target."""

    documents: DataFrame
    totals: list[GroupTotal]


def classify(
    documents: DataFrame, classifier: DomainClassifier, keep_text: bool = True
) -> ClassifiedCorpus:
    """Store the documents with ``n_tokens`` (words), their domain ``posteriors`` and a ``text_hash``.

    A mix needs nothing else of a text. Where only the rates are wanted, turn ``keep_text`` off, and no copy of the
    corpus is written.
    """
    words = unique_column_name(documents, "words")
    measures = {
        "n_tokens": F.size(words).cast("long"),
        "posteriors": transform(
            classifier.posteriors(col(words)),
            lambda share: F.round(share, MEMBERSHIP_DIGITS),
        ),
        "text_hash": xxhash64("text"),
    }
    measured = (
        documents.withColumn(words, tokenize_words(sanitize_text()))
        .withColumns(measures)
        .drop(words)
    )
    return ClassifiedCorpus(
        materialize(measured if keep_text else measured.drop("text")),
        classifier.domains,
    )


def smoothed_source_weights(
    corpus: ClassifiedCorpus, exponent: float = 0.5, sources: int = 64
) -> dict[str | None, float]:
    """Weights that lift small sources: each one's tokens to the power ``exponent``.

    The largest ``sources`` get their own weight. All the others, and rows without a source, are one group ``None``.
    """
    weights = materialize(
        corpus.documents.groupBy("source").agg(
            F.pow(F.sum("n_tokens"), exponent).alias("weight")
        )
    )
    named = dict(
        weights.dropna().orderBy(desc("weight"), "source").limit(sources).collect()
    )
    rest = (
        weights.where(~col("source").isin(list(named)).eqNullSafe(True))
        .agg(F.sum("weight"))
        .first()[0]
    )
    return named | ({None: rest} if rest else {})


def mix(
    corpus: ClassifiedCorpus,
    domain_weights: Mapping[str, float],
    source_weights: Mapping[str | None, float] | None = None,
    settings: MixSettings = MixSettings(),
) -> MixResult:
    """Add each document's fitted ``rate``, and the ``n_copies`` drawn at that rate.

    Weights are relative. Those of groups without tokens are ignored, and a group without a weight has the target
    0; sources that are null or not named form the group ``None``. If no weight of a kind is left, that kind is
    not steered. Where targets conflict or need rates over the limit, the mix is the closest that can be had.
    A text without words has the rate 0. ``n_copies`` is the rate rounded up or down by a hash of id and text.
    """
    source_weights = source_weights or {}
    if (
        len(source_weights) > MAX_SOURCES
        or min([0, *domain_weights.values(), *source_weights.values()]) < 0
    ):
        raise ValueError(
            f"Weights cannot be negative, and at most {MAX_SOURCES} sources can have one"
        )
    documents = corpus.documents
    sources = [name for name in source_weights if name is not None]
    groups = [
        ("domain", name, domain_weights.get(name, 0.0)) for name in corpus.domains
    ]
    memberships = col("posteriors")
    if source_weights:
        groups += [
            ("source", name, source_weights.get(name, 0.0)) for name in (None, *sources)
        ]
        memberships = concat(memberships, _source_memberships(sources))

    with StagingSlot() as cells:
        cells.put(
            documents.groupBy(memberships.alias("memberships")).agg(
                F.sum("n_tokens").alias("tokens")
            )
        )
        cores = documents.sparkSession.sparkContext.defaultParallelism
        tasks = max(cores, math.ceil(cells.table.count() / CELLS_PER_TASK))
        steps, totals = _fit_sampling_rates(
            cells.table.coalesce(tasks), groups, settings
        )

    rate = when(
        col("n_tokens") > 0,
        let(memberships, lambda own: _sampling_rate(own, steps, settings)),
    ).otherwise(0.0)
    copies = floor(
        col("rate") + uniform(settings.seed, lit("copies"), "doc_id", "text_hash")
    )
    return MixResult(
        documents.withColumn("rate", rate).withColumn("n_copies", copies), totals
    )


def explode_copies(rated: DataFrame) -> DataFrame:
    """The mixed corpus: each rated document ``n_copies`` times, with the number of the ``copy`` from 1."""
    drawn = rated.where(col("n_copies") > 0)
    return drawn.withColumn(
        "copy", explode(sequence(lit(1), col("n_copies").cast("int")))
    )


def _source_memberships(sources: Sequence[str]) -> Column:
    """A 1 at the place of the row's source, counted from 1, or at place 0 for any other source."""
    place = coalesce(
        array_position(complex_literal(sources, "array<string>"), col("source")), lit(0)
    )
    places = sequence(lit(0), lit(len(sources)))
    return let(
        place,
        lambda own: transform(places, lambda other: (other == own).cast("double")),
    )


def _fit_sampling_rates(
    cells: DataFrame, groups: list[tuple[str, str | None, float]], settings: MixSettings
) -> tuple[list[list[float]], list[GroupTotal]]:
    """The steps of the descent. A pass is one aggregate, which yields the gaps from which the next step follows.

    Each squared gap is divided by its group's tokens, and each document's step by its own tokens. The curvature
    is then at most 1 for each kind of group, which gives a step size that always converges.
    """
    found = _group_totals(cells, lit(1.0), len(groups))
    weights = [
        weight if tokens else 0.0
        for (_, _, weight), tokens in zip(groups, found, strict=True)
    ]
    kinds = [kind for kind, _, _ in groups]

    def of_kind(values: list[float], kind: str) -> float:
        return sum(
            value for value, own in zip(values, kinds, strict=True) if own == kind
        )

    steered = {kind for kind in kinds if of_kind(weights, kind)}
    targets = [
        settings.size
        * (
            of_kind(found, kind) * weight / of_kind(weights, kind)
            if kind in steered
            else tokens
        )
        for kind, weight, tokens in zip(kinds, weights, found, strict=True)
    ]
    step_size = 2 / (len(steered) + 1)
    gains = [
        step_size / tokens if tokens and kind in steered else 0.0
        for kind, tokens in zip(kinds, found)
    ]

    def agree(these: list[float], those: list[float], tolerance: float) -> bool:
        return all(
            abs(a - b) <= tolerance * tokens
            for a, b, tokens, gain in zip(these, those, found, gains)
            if gain
        )

    steps, expected = [], [
        min(settings.size, settings.max_rate) * tokens for tokens in found
    ]
    while len(steps) < settings.max_passes and not agree(
        expected, targets, settings.tolerance
    ):
        steps.append(
            [
                gain * (target - now)
                for gain, target, now in zip(gains, targets, expected, strict=True)
            ]
        )
        before, expected = expected, _group_totals(
            cells, _sampling_rate(col("memberships"), steps, settings), len(groups)
        )
        if agree(expected, before, settings.tolerance / 20):
            break
    names = [name for _, name, _ in groups]
    return steps, [
        GroupTotal(*row)
        for row in zip(kinds, names, found, targets, expected, strict=True)
    ]


def _sampling_rate(
    memberships: Column, steps: list[list[float]], settings: MixSettings
) -> Column:
    """A document's rate after the steps so far. Replaying them is cheaper than storing the rates after each."""

    def descend(rate: Column, step: Column) -> Column:
        pulls = zip_with(memberships, step, lambda share, pull: share * pull)
        moved = aggregate(pulls, rate, lambda total, pull: total + pull)
        return least(greatest(moved, lit(0.0)), lit(float(settings.max_rate)))

    start = lit(float(min(settings.size, settings.max_rate)))
    return aggregate(complex_literal(steps, "array<array<double>>"), start, descend)


def _group_totals(cells: DataFrame, rate: Column, groups: int) -> list[float]:
    if not groups:
        return []
    drawn = cells.select("memberships", (rate * col("tokens")).alias("drawn"))
    totals = drawn.agg(
        *(F.sum(col("drawn") * col("memberships")[group]) for group in range(groups))
    ).first()
    return [total or 0.0 for total in totals]
