"""Stratified sampling of labelled rows for classifier training."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, desc, get

from barwright.llm.columns import complex_literal, uniform

MAX_CLASSES = 256


class ClassSample(NamedTuple):
    """Sampled rows, whose ``label`` is an index into ``classes``, and the size of each class before sampling."""

    rows: DataFrame
    classes: list[str]
    sizes: list[int]


def sample_classes(
    df: DataFrame, label_col: str, rows_per_class: int, seed: int = 0
) -> ClassSample:
    """Sample about ``rows_per_class`` rows per class without shuffling the text. Smaller classes are kept in full.

    Rows with a null label are dropped. Classes are sorted by descending size, then by name. To bound model
    size, raises ``ValueError`` if there are more than ``MAX_CLASSES`` classes.
    """
    class_name = col(label_col).cast("string")
    labelled_df = df.where(class_name.isNotNull())
    counts_df = labelled_df.groupBy(class_name.alias("name")).agg(
        count("*").alias("size")
    )
    class_counts = (
        counts_df.orderBy(desc("size"), "name").limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"The column {label_col} has more than {MAX_CLASSES} distinct values"
        )
    classes = [row.name for row in class_counts]
    sizes = [row.size for row in class_counts]
    class_index = (
        array_position(complex_literal(classes, "array<string>"), class_name) - 1
    ).cast("int")
    fraction = get(
        complex_literal([rows_per_class / size for size in sizes], "array<double>"),
        class_index,
    )
    sampled_df = labelled_df.where(uniform(seed, "doc_id", "text") < fraction)
    return ClassSample(
        sampled_df.select(class_index.alias("label"), "text"), classes, sizes
    )
