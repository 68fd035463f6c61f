"""Language identification with a byte-level convolutional network."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from tabulark.functions.columns import column
from tabulark.llm.batches import as_bytes, with_computed_columns
from tabulark.llm.byte_network import ByteNetwork, train_network
from tabulark.llm.samples import stratified_sample

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_EXCERPT_BYTES = 512


class LanguageModel(NamedTuple):
    """Language labels and the trained network, which is ``None`` if there are no labels."""

    languages: list[str]
    network: ByteNetwork | None


def train_language_model(
    labelled_df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    max_documents: int = 20_000,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows that have a language label and at least one letter.

    Args:
        key: Column used only for sampling, never as a model feature.
        max_documents: Training sample size, split evenly across languages. Each document
            contributes up to 512 bytes from a pseudorandom offset. Examples are deduplicated.
    """
    text_bytes = column(text).cast("binary")
    n_offsets = greatest(length(text_bytes) - _EXCERPT_BYTES + 1, lit(1))
    start = pmod(xxhash64(text_bytes), n_offsets).cast("int") + 1
    excerpts = labelled_df.filter(column(text).rlike(_LETTER_PATTERN)).select(
        column(key).alias("key"),
        column(language).cast("string").alias("language"),
        substring(text_bytes, start, _EXCERPT_BYTES).alias("excerpt"),
    )
    sample = stratified_sample(
        excerpts, "language", ["key", "excerpt"], max_documents, seed
    )
    examples = sorted(
        set(zip(sample["language"].to_pylist(), as_bytes(sample["excerpt"])))
    )
    if not examples:
        return LanguageModel([], None)
    label_names, texts = zip(*examples)
    languages, labels = np.unique(np.array(label_names, object), return_inverse=True)
    return LanguageModel(
        list(languages), train_network(texts, labels, len(languages), steps, seed)
    )


def with_language(
    documents: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, computed over all windows of each text.

    Text that is null or has no letters is labelled ``und`` with score 0, as is every row if the
    model had no training data. Ties are broken by language name. Duplicate rows are preserved, and
    existing output columns are overwritten.
    """
    languages = np.array(model.languages, object)

    def predict(texts: pa.Array, has_letters: pa.Array) -> tuple:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = pc.indices_nonzero(has_letters).to_numpy()
        if len(valid_indices) and model.network is not None:
            probabilities = model.network.probabilities(
                as_bytes(texts.take(valid_indices))
            )
            predictions[valid_indices] = languages[probabilities.argmax(axis=1)]
            scores[valid_indices] = probabilities.max(axis=1)
        return predictions, scores

    inputs = [column(text), column(text).rlike(_LETTER_PATTERN)]
    return with_computed_columns(
        documents, inputs, predict, "lang_pred string, score double"
    )
