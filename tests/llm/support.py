"""Small test corpora and helpers. All texts, names and numbers are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tabulark.llm.inputs import DOCUMENTS
from tabulark.sources.literal import from_rows

PYTHON_NODES = ("Python", "Pandas", "Arrow")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "count block _result _identity _found _slot row group node text_ 1.5".split()
)


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text, seed, num_changes):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Éa b\x00 漢字 😀\x1c é"),
    (6, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (6, generate_text(2, 60)),
    (None, generate_text(3, 60)),
    (None, None),
    (-7, "x" * 100_000),
    (2**62, generate_text(4, 60_000)),
]


def make_texts_df(spark, rows):
    return from_rows(spark, rows, "doc_id bigint, text string")


def make_documents_df(spark, rows):
    document_rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    return from_rows(spark, document_rows, DOCUMENTS.schema)


def with_conflicting_columns(df, *output_columns):
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_conflicting_columns_preserved(rows):
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
