"""Test helpers for generating synthetic text and documents."""

import random
import string

import duckdb

from cellwear.llm.tables import COLUMNS
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(count, seed, alphabet=string.ascii_lowercase):
    rng = random.Random(f"{seed}")
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_prose(n_words, seed, alphabet=string.ascii_lowercase):
    """Generate ``n_words`` random words, grouped into ten-word sentences."""
    tokens = words(n_words, seed, alphabet)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def make_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_extra_columns(df, *names):
    """Add literal string columns, each with its own name as the value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def run_sql(sql, data_dir):
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in COLUMNS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
