"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.llm.batches import (
    Ragged,
    make_arrow_udf,
    texts_to_ragged,
    lengths_to_offsets,
    concat_ranges,
    share,
)
from curbgrid.llm.columns import with_struct_fields
from curbgrid.llm.convolution import CHUNK_BYTES, ByteNetwork, chunk_texts

MAX_EXAMPLES = 8192
CHUNKS_PER_EXAMPLE = 16


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> ByteNetwork:
    """Train the classifier on ``labels``, which maps each ``doc_id`` to a ``label`` of 0 or 1.

    Training uses at most ``max_examples`` documents sampled by id hash, each with up to
    ``CHUNKS_PER_EXAMPLE`` evenly spaced chunks (at most 16 MB in total by default). The sample is
    independent of row order and partitioning. Null ids and invalid labels are ignored, null texts are
    treated as empty, and rows are deduplicated. With no examples, the model scores every text 0.5.
    """
    texts_df = documents.select("doc_id", "text")
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    valid_labels_df = (
        labels.select("doc_id", "label").where("label IN (0, 1)").distinct()
    )
    matched_labels_df = valid_labels_df.join(
        texts_df.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels_df = matched_labels_df.orderBy(sample_hash, "label").limit(
        max_examples
    )
    sample_chunks_udf = make_arrow_udf(documents.sparkSession, _sample_chunks, "binary")
    examples = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "label", sample_chunks_udf("text").alias("chunks"))
        .distinct()
        .orderBy(sample_hash, "label", "chunks")
        .limit(max_examples)
        .toArrow()
    )
    example_bytes = texts_to_ragged(examples["chunks"].combine_chunks())
    chunks = Ragged(
        example_bytes.values.reshape(-1, CHUNK_BYTES),
        example_bytes.offsets // CHUNK_BYTES,
    )
    return ByteNetwork.fit(chunks, examples["label"].to_numpy(), seed)


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, based only on the untruncated ``text``.

    Null texts are treated as empty, and identical texts get the same score. Very long texts are
    convolved a few chunks at a time. Other columns are preserved; an existing ``score`` column is
    replaced. Empty input produces no rows.
    """
    shared_model = share(documents.sparkSession, model)

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(shared_model.value.probabilities(chunk_texts(texts)))

    score_udf = make_arrow_udf(documents.sparkSession, predict_probabilities, "double")
    return with_struct_fields(documents, F.struct(score_udf("text").alias("score")))


def _sample_chunks(texts: pa.Array) -> pa.BinaryArray:
    chunks = chunk_texts(texts)
    counts = np.minimum(chunks.lengths, CHUNKS_PER_EXAMPLE)
    strides = np.repeat(chunks.lengths / counts, counts)
    sample_indices = np.repeat(chunks.starts, counts) + (
        (concat_ranges(0, counts) + 0.5) * strides
    ).astype(np.int64)
    return Ragged(
        chunks.values[sample_indices].ravel(), lengths_to_offsets(counts) * CHUNK_BYTES
    ).to_binary()
