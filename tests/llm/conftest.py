import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabulark.llm.bpe import DEFAULT_RANKS
from tabulark.llm.inputs import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import write_dataset


@pytest.fixture(scope="session")
def encoding():
    return build_tiktoken_encoding(Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for dataset in (BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS):
        write_dataset(data_dir, dataset, [])
    return data_dir


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    documents = [
        (*row, "xx" if n % 2 else None, None, None)
        for n, row in enumerate(EDGE_CASE_ROWS)
    ]
    vectors = [
        [1.0, 2.0],
        None,
        [],
        [float("nan"), 1.0],
        [None],
        [3e38],
        [1.0, 2.0],
        [-0.001],
    ]
    write_dataset(data_dir, DOCUMENTS, documents)
    write_dataset(
        data_dir,
        BENCHMARK,
        [(1, None), (2, "ONE!"), (None, generate_text(3, 12)), (2, "?")],
    )
    write_dataset(
        data_dir,
        EMBEDDINGS,
        [(50 * n, vector, None) for n, vector in enumerate(vectors)],
    )
    write_dataset(
        data_dir, LABELS, [(1, None, 1), (None, 0, None), (6, 1, 0), (6, 0, 0)]
    )
    return data_dir


@pytest.fixture(scope="session")
def patchy_dir(medium_dir, tmp_path_factory):
    """Copy the realistic corpus tables, setting every 25th text and embedding to null."""
    data_dir = tmp_path_factory.mktemp("patchy")
    for name, column in (
        ("documents", "text"),
        ("benchmark", "text"),
        ("embeddings", "embedding"),
    ):
        table = pq.read_table(medium_dir / f"{name}.parquet")
        rows = table.to_pylist()
        for row in rows[7::25]:
            row[column] = None
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return data_dir
