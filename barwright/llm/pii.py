"""Finding and redacting personal data, with built-in functions only.

Fixed rules find well-formed e-mail addresses, IP addresses, card numbers and international phone numbers.
Beyond them, loose generators propose overlapping candidates, gradient-boosted trees score each by its format and
context, and a calibrated threshold per kind selects those to redact. MLlib grows the trees, which are then
applied as a SQL expression inside each row: detection shuffles nothing.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode_outer,
    expr,
    get,
    lit,
    sequence,
    transform,
    upper,
    when,
)

from barwright.llm.columns import (
    complex_literal,
    let,
    unique_column_name,
    uniform,
    sanitize_text,
)
from barwright.llm.pii_spans import (
    PII_KINDS,
    PREFILTER_PATTERN,
    candidates,
    sort_spans,
    drop_nested_spans,
    rule_spans,
)
from barwright.sources.scratch import materialize, staging_scope

CANDIDATES_PER_TASK = 100_000

_SPANS_SCHEMA = "array<struct<kind: string, start: int, stop: int>>"


@dataclass(frozen=True)
class DetectorSettings:
    """The trees, and their thresholds.

    The share ``held_out`` of the texts is kept from the trees. On these, each kind gets the threshold at which the
    errors cost least, a missed span costing ``miss_cost`` times as much as a needless redaction.
    """

    trees: int = 16
    depth: int = 6
    learning_rate: float = 0.4
    held_out: float = 0.3
    miss_cost: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class Detector:
    """The trees' margin as SQL over a ``candidate``, and the margin from which each kind is selected."""

    margin_sql: str
    thresholds: Mapping[str, float]


def fit_detector(
    annotated: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> Detector:
    """Learn from rows of a ``text`` and all its true ``spans``. A candidate is right if it equals one of them.

    Without any candidate to learn from, the detector adds nothing to the rules.
    """
    proposed = annotated.select(
        "text", "spans", explode_outer(candidates(sanitize_text())).alias("candidate")
    )
    is_right = array_contains(
        col("spans").cast(_SPANS_SCHEMA), col("candidate.span")
    ).eqNullSafe(True)
    examples = proposed.where(col("candidate").isNotNull()).select(
        "candidate",
        is_right.cast("int").alias("label"),
        (uniform(settings.seed, "text") < settings.held_out).alias("held_out"),
    )
    with staging_scope():
        examples = materialize(examples)
        training = examples.where(~col("held_out")).select(
            "candidate.features", "label"
        )
        if not (size := training.count()):
            return Detector("0D", dict.fromkeys(PII_KINDS, 1.0))
        # The order of the rows decides between equally good splits, so it must not depend on the input's layout.
        training = training.repartition(
            math.ceil(size / CANDIDATES_PER_TASK)
        ).sortWithinPartitions("features", "label")
        booster = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            minInstancesPerNode=5,
            seed=settings.seed,
        )
        model = booster.fit(
            training.withColumn("features", array_to_vector("features"))
        )
        trees = zip(model.treeWeights, model.trees, strict=True)
        margin_sql = " + ".join(
            _tree_to_sql(tree._java_obj.rootNode(), weight) for weight, tree in trees
        )
        return Detector(
            margin_sql,
            _calibrate_thresholds(
                examples.where("held_out"), margin_sql, settings.miss_cost
            ),
        )


def find_pii(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add ``base_spans``, from the rules, and ``spans``: these and the selected candidates, by start and kind.

    A span is ``kind``, ``start`` and ``stop``, in code points from 0 with the end excluded. A candidate that equals
    or lies inside another span is left out. Both arrays are empty for a null or empty text.
    """
    proposed = unique_column_name(documents, "candidates")
    promising = when(col("text").rlike(PREFILTER_PATTERN), sanitize_text())
    base = coalesce(
        sort_spans(let(promising, rule_spans)), complex_literal([], _SPANS_SCHEMA)
    )
    found = documents.withColumns(
        {"base_spans": base, proposed: let(promising, candidates)}
    )

    margins = expr(
        f"transform({proposed}, candidate -> struct(candidate.span, {detector.margin_sql} AS margin))"
    )
    thresholds = complex_literal(detector.thresholds, "map<string, double>")
    selected = F.filter(
        margins, lambda scored: scored.margin >= thresholds[scored.span.kind]
    ).span
    together = array_union(
        "base_spans", drop_nested_spans(concat("base_spans", selected))
    )
    return found.withColumn(
        "spans", coalesce(sort_spans(together), col("base_spans"))
    ).drop(proposed)


def redact_pii(documents: DataFrame, detector: Detector) -> DataFrame:
    """As ``find_pii``, and replace each span in ``text`` by its kind, such as ``[EMAIL]``.

    Spans that lie inside another leave no mark of their own. A text without spans, null included, is unchanged.
    """
    spans = col("spans")
    redacted = let(
        drop_nested_spans(spans),
        lambda outer: let(
            F.split(sanitize_text(), ""), lambda each: _mask_spans(each, outer)
        ),
    )
    text = when(F.size(spans) > 0, redacted).otherwise(col("text"))
    return find_pii(documents, detector).withColumn("text", text)


def _mask_spans(characters: Column, spans: Column) -> Column:
    """Slicing an array costs only the slice, whereas each substring of a string would scan it from its start."""

    def between(start: Column, stop: Column) -> Column:
        places = when(stop > start, sequence(start, stop - 1))
        return concat_ws("", transform(places, lambda place: characters[place]))

    def up_to_end_of(found: Column, at: Column) -> Column:
        gap = between(coalesce(get(spans, at - 1).stop, lit(0)), found.start)
        return concat(gap, lit("["), upper(found.kind), lit("]"))

    return concat_ws(
        "",
        transform(spans, up_to_end_of),
        between(element_at(spans, -1).stop, F.size(characters)),
    )


def _tree_to_sql(node: JavaObject, weight: float) -> str:
    if not node.numDescendants():
        return f"{weight * node.prediction()!r}D"
    split = node.split()
    branches = f"{_tree_to_sql(node.leftChild(), weight)}, {_tree_to_sql(node.rightChild(), weight)}"
    return f"if(candidate.features[{split.featureIndex()}] <= {split.threshold()!r}D, {branches})"


def _calibrate_thresholds(
    examples: DataFrame, margin_sql: str, miss_cost: float
) -> dict[str, float]:
    """Margins are rounded, so the rows collected are bounded by the range of the trees' leaves."""
    scored = examples.select(
        expr(f"transform(array(candidate), candidate -> {margin_sql})")[0].alias(
            "margin"
        ),
        "*",
    )
    levels = scored.groupBy("candidate.span.kind", F.round("margin", 2).alias("margin"))
    counted = levels.agg(
        F.sum("label").alias("right"), F.sum(1 - col("label")).alias("wrong")
    ).collect()
    thresholds = {}
    for kind in PII_KINDS:
        own = sorted(
            (level for level in counted if level.kind == kind),
            key=lambda level: level.margin,
        )
        bounds = pairwise([-math.inf, *(level.margin for level in own), math.inf])
        # What it costs to put the threshold in each gap between margins, compared with selecting everything.
        costs = accumulate(
            (miss_cost * level.right - level.wrong for level in own), initial=0
        )
        cuts = (_threshold_between(low, high) for low, high in bounds)
        thresholds[kind] = min(
            zip(costs, cuts, strict=True),
            key=lambda option: (option[0], abs(option[1])),
        )[1]
    return thresholds


def _threshold_between(low: float, high: float) -> float:
    """The middle of a gap between margins or, if it is open on one side, its point nearest to even odds."""
    return (
        (low + high) / 2
        if math.isfinite(high - low)
        else min(max(0.0, low + 0.01), high - 0.01)
    )
