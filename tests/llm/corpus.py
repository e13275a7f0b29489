"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random

from pyspark.sql.functions import length, lit

from bursalens.sources.literals import literal_table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label train rank term count text_key lines kept flips position node leaks ids spans host rule features"
).split()


def generate_text(seed, num_words=60):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "één\N{NO-BREAK SPACE}Wörd 😀\x00"),
    (5, generate_text(5, 40_000)),
    (6, "x" * 200_000),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (None, generate_text(8)),
]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def corpus(spark, rows):
    """Build a multi-partition documents DataFrame from (id, text) pairs, adding `CONFLICTING_COLUMNS`."""
    df = literal_table(spark, rows, "doc_id bigint, text string").repartition(3)
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": lit("web"),
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(df.withColumns(metadata_columns))


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, label int")


def collect_by_doc_id(df, column):
    return {row.doc_id: row[column] for row in df.collect()}
