"""Small synthetic corpora and shared helpers for the corpus tests."""

import re
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from barwright.sources.scratch import create_summary_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "  spaces at both ends \n",
    "no\N{NO-BREAK SPACE}break\x1cor\x85other\N{LINE SEPARATOR}spaces",
    "ÀÉÎ Straße İstanbul ﬁ e\N{COMBINING ACUTE ACCENT}",
    "日本語のテキスト 🙂🙂 𝐙\x00end",
    "12345 67.89 !!! $$$",
    "<s> </s> <unk> <0x41>",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None):
    """Create a documents DataFrame with three partitions. IDs are sequential from 0 unless ``ids`` is given."""
    return create_summary_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    ).repartition(3)


def add_conflicting_columns(df, *column_names):
    """Add the given columns and one with a dot in its name, each holding its own name as a literal."""
    return df.withColumns({name: lit(name) for name in (*column_names, "odd.name")})


def assert_columns_preserved(rows, *column_names):
    assert all(
        row[name] == name for row in rows for name in (*column_names, "odd.name")
    )


def to_multiset(rows):
    """Convert rows to a multiset for order-insensitive comparison that preserves duplicates."""
    return Counter(repr(tuple(row)) for row in rows)


def run_sql(sql, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
        return pa.table(connection.sql(sql))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
