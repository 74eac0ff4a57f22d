"""Small synthetic corpora and reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lorehouse.llm.tables import TABLE_SCHEMAS
from lorehouse.llm.tasks import arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r",
    "one",
    " one\n",
    "no break\x1c\x85",
    "nul\x00 🌙 É é",
    "x" * 50_000,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "block",
    "copies",
    "copy",
    "count",
    "digest",
    "group",
    "group_size",
    "kept",
    "length",
    "part",
    "row",
    "score",
    "size",
    "_bits",
    "_salt",
    "_word",
    "odd.name",
)


class TextGenerator(random.Random):
    """Generate random texts from a vocabulary large enough to avoid accidental overlap."""

    def words(self, count):
        return ["".join(self.choices("bcdfghjkmnpqrstvwxz", k=6)) for _ in range(count)]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, words, num_edits):
        """Join ``words`` into a text, replacing ``num_edits`` of them with random words."""
        positions = set(self.sample(range(len(words)), num_edits))
        return " ".join(
            self.words(1)[0] if i in positions else word for i, word in enumerate(words)
        )


def make_df(spark, ddl, rows):
    """Create a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    schema = arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [F.lit(7).alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table, ddl).repartition(3).select("*", *extra_columns)


def make_documents_df(spark, texts, ids=None):
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    return make_df(
        spark, "doc_id long, text string", zip(ids or range(len(texts)), texts)
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def get_shingles(text, shingle_size):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def find_components_brute_force(texts, shingle_size):
    """Return the lowest index in each text's connected component, linking texts with shingle Jaccard similarity >= 0.8."""
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    parent = list(range(len(texts)))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            intersection_size := len(left & right)
        ) and 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        ):
            low, high = sorted((find_root(i), find_root(j)))
            parent[high] = low
    return [find_root(i) for i in range(len(texts))]


def assert_matches_sql(df, data_dir, sql):
    """Assert that the column names and rows match the DuckDB result, ignoring row order."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        assert Counter(map(tuple, df.collect())) == Counter(expected.fetchall())
