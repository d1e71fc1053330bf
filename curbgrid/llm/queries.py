"""Predefined corpus reports, each applying one operator to the full tables in ``data_dir``."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.llm.batches import (
    Ragged,
    make_arrow_udf,
    texts_to_ragged,
    lists_to_ragged,
)
from curbgrid.llm.byte_bpe import BytePairCodec, Vocabulary
from curbgrid.llm.chat import ChatFormatter
from curbgrid.llm.chat_template import ChatTemplate
from curbgrid.llm.decontamination import find_benchmark_items
from curbgrid.llm.language import LanguageModel, identify_languages
from curbgrid.llm.line_dedup import dedup_lines
from curbgrid.llm.near_duplicates import group_near_duplicates
from curbgrid.llm.quality_model import score_quality, train_quality_model
from curbgrid.llm.quality_rules import METRICS, apply_quality_rules
from curbgrid.llm.sharding import assign_shards
from curbgrid.llm.tables import BENCHMARK, DOCUMENTS, LABELS, tokenizer_file
from curbgrid.llm.token_counts import count_tokens

NEAR_DUPLICATE_PERCENT = 85
GOOD_QUALITY_SCORE = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 8


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec(spark, Vocabulary.read())
    digest_udf = make_arrow_udf(
        spark,
        _compute_token_digests,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    digests_df = DOCUMENTS.read(spark, data_dir).withColumn(
        "digests", digest_udf(codec.round_trip("text"))
    )
    return digests_df.select("doc_id", "digests.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return group_near_duplicates(
        DOCUMENTS.read(spark, data_dir), NEAR_DUPLICATE_PERCENT
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Round-trip each conversation through its prefix tree and return digests of its turns and loss text."""
    template = ChatTemplate()
    formatter = ChatFormatter(
        turns.sparkSession, Vocabulary.read(special=template.markers), template
    )
    serialised_turns = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return formatter.read_back(formatter.format(turns)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({serialised_turns}, 256) AS turns_sha256",
        "bigint(char_length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(char_length(formatted)) AS formatted_chars",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every occurrence of lines found in ten or more documents."""
    return dedup_lines(DOCUMENTS.read(spark, data_dir), keep_first=False).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and highest containment score."""
    documents = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return find_benchmark_items(documents, BENCHMARK.read(spark, data_dir)).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.containment), 0D) AS containment",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained with one of five folds held out."""
    documents = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = (
        LABELS.read(spark, data_dir)
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return score_quality(documents, train_quality_model(documents, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    documents = DOCUMENTS.read(spark, data_dir).selectExpr(
        "doc_id", "text", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    return count_tokens(documents, tokenizer_file(PIECE_MODEL_FILE)).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and whether it passes the rules."""
    return apply_quality_rules(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", *METRICS, "base_failed", "kept", "n_dropped", "removed_chars"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size; adding a shard requires a full reshard."""
    documents = DOCUMENTS.read(spark, data_dir).selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(documents, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of three folds held out."""
    documents = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = LanguageModel.train(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given fold. Documents with a null id are in no fold."""
    return F.expr(f"crc32(string(doc_id)) % {of} <=> {fold}")


def _compute_token_digests(coded: pa.StructArray) -> pa.StructArray:
    ids = lists_to_ragged(coded.field("token_ids"))
    digests = (
        pa.array(
            [sha256(rows.row(i)).hexdigest() for i in range(len(coded))], pa.string()
        )
        for rows in (
            Ragged(ids.values.astype("<u4"), ids.offsets),
            texts_to_ragged(coded.field("decoded")),
        )
    )
    return pa.StructArray.from_arrays(
        [ids.lengths, *digests], ["n_tokens", "ids_sha256", "decoded_sha256"]
    )
