"""Synthetic text and DataFrame helpers for the tests."""

import random

import duckdb

from tests.support import SQL, assert_same_rows, frame
from tradeloom.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES

TEXT_TABLES = (DOCUMENTS, LABELS, BENCHMARK, PAGES, CONVERSATIONS)
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "label",
    "fingerprint",
    "digests",
    "edit",
    "words",
    "start",
    "ids",
    "shard",
    "offset",
    "host",
    "verdict",
    "counts",
    "n_words",
    "path",
    "said",
    "_salt",
)


def random_text(seed, num_words, syllables=SYLLABLES):
    """Generate a text of random words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_documents_df(spark, rows):
    """Create a DataFrame of `doc_id` and `text`, plus columns whose names collide with the operators' own."""
    return with_conflicting_columns(
        frame(spark, {"doc_id": "bigint", "text": "string"}, list(rows))
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def edge_case_documents():
    """Return rows covering null ids and texts, empty and very long texts, a duplicate row, and a duplicate id."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "ÉCOLE İstanbul \u212a 😀 日本語のテキスト a\u00a0b <|endoftext|>"),
        (5, random_text("long", 60_000)),
        (6, random_text("twice", 80)),
        (6, random_text("twice", 80)),
        (6, random_text("same id", 80)),
        (None, random_text("no id", 80)),
        (None, None),
    ]


def assert_matches_named_sql(result_df, query_name, data_dir, statements=SQL):
    """Assert that `result_df` matches the named SQL query, run in DuckDB, on the columns the query returns."""
    with duckdb.connect() as connection:
        for spec in TEXT_TABLES:
            if spec.name in statements[query_name]:
                connection.execute(
                    f"CREATE VIEW {spec.name} AS SELECT * FROM '{data_dir}/{spec.name}.parquet'"
                )
        expected = connection.execute(statements[query_name])
        assert_same_rows(
            result_df.select(*(column[0] for column in expected.description)).collect(),
            expected.fetchall(),
        )
