"""Score and filter documents with a byte-level convolutional network."""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from careledger.llm import convnet
from careledger.llm.tasks import apply_text_udf, pack_binary_array
from careledger.storage.files import Folder

THRESHOLD = 0.7

MAX_EXAMPLES = 8192
CHUNKS_PER_EXAMPLE = 8
TRAINING_STEPS = 300

_WEIGHTS_FILE = "weights.json"


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier that predicts the probability of label 1 from the text alone."""

    network: convnet.Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        chunks_per_example: int = CHUNKS_PER_EXAMPLE,
        steps: int = TRAINING_STEPS,
        seed: int = 0,
    ) -> Self:
        """Train on the documents whose `doc_id` has a `label` of 0 or 1. Other labels and null ids are skipped.

        The training set is capped at `max_examples` documents, sampled by a hash of their id, each with at
        most `chunks_per_example` chunks from across its whole text (16 MB in total by default). A document
        with both labels is an example of each class. If there are no negative examples, every text scores 1.
        """
        sample_key = xxhash64(lit(seed), "doc_id")
        valid_labels = (
            labels.select("doc_id", "label").filter(col("label").isin(0, 1)).distinct()
        )
        matched_labels = valid_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = broadcast(
            matched_labels.orderBy(sample_key, "label").limit(max_examples)
        )
        chunks = apply_text_udf(
            "text", partial(_chunk_examples, chunks_per_example), "binary"
        )
        labelled_df = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples_df = labelled_df.select(
            sample_key.alias("lot"), "label", chunks.alias("chunks")
        )
        sample = examples_df.orderBy(*examples_df.columns).take(max_examples)

        texts = [
            np.frombuffer(row.chunks, convnet.SYMBOL_TYPE).reshape(
                -1, convnet.CHUNK_BYTES
            )
            for row in sample
        ]
        return cls(
            convnet.train(texts, np.array([row.label for row in sample]), steps, seed)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 over the full text. Null is scored as '', a single chunk of padding."""
        return apply_text_udf(text, self.network.probabilities, "double")

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose text scores at least `threshold`, including duplicates and null ids."""
        return docs.filter(self.score("text") >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model weights to `path`, which must not already contain a weights file."""
        weights = {
            name: layer.tolist() for name, layer in self.network._asdict().items()
        }
        Folder(spark, path).create_json(_WEIGHTS_FILE, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by `save`."""
        weights = Folder(spark, path).read_json(_WEIGHTS_FILE)
        return cls(
            convnet.Network(
                **{name: np.array(layer, np.float32) for name, layer in weights.items()}
            )
        )


def _chunk_examples(at_most: int, texts: pa.Array) -> pa.Array:
    chunks, counts = convnet.chunk_texts(texts, at_most)
    return pack_binary_array(
        np.append(0, np.cumsum(counts)) * convnet.CHUNK_BYTES, chunks.ravel()
    )
