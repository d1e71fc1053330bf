"""Turn raw documents into training tokens: filter by language, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the
last preserve the document schema. Each stage's output is persisted as Parquet in a shared directory,
so executor loss or an interrupted run never forces earlier stages to be recomputed.

Null and empty texts are dropped in the first stage, and duplicate rows in the third. Rows with a null id
pass through near-duplicate removal. Texts are never truncated, extra columns are passed through
regardless of name, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.llm.byte_bpe import BytePairCodec, Vocabulary
from curbgrid.llm.columns import restore_columns, alias_passthrough_columns
from curbgrid.llm.decontamination import drop_contaminated
from curbgrid.llm.language import LanguageModel, identify_languages
from curbgrid.llm.line_dedup import dedup_lines
from curbgrid.llm.near_duplicates import drop_near_duplicates
from curbgrid.llm.tables import BENCHMARK, DOCUMENTS
from curbgrid.runtime import new_scratch_path, session_builder
from curbgrid.sources.versions import VersionedDirectory

MIN_LANGUAGE_SCORE = 0.05


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not confidently match a labelled language, and fill in a missing ``lang``.

    If there are no labelled documents to train on, only documents containing no letters are dropped.
    """
    aliased_docs = alias_passthrough_columns(docs, "text", "lang")
    model = LanguageModel.train(aliased_docs)
    is_accepted = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.samples
        else F.col("text").rlike(r"\p{L}")
    )
    accepted_docs = identify_languages(aliased_docs, model).where(is_accepted)
    return restore_columns(
        accepted_docs.withColumn("lang", F.coalesce("lang", "lang_pred")), docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of lines in ten or more documents; drop documents this leaves blank."""
    deduped_docs = dedup_lines(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    remaining_docs = deduped_docs.where(r"n_dropped = 0 OR kept_text RLIKE r'\S'")
    updated_columns = {
        "text": F.col("kept_text"),
        "n_chars": F.char_length("kept_text").cast("bigint"),
    }
    return restore_columns(remaining_docs.withColumns(updated_columns), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``decodes_back`` flags a lossless round trip."""
    codec = BytePairCodec(spark, Vocabulary.read())
    round_trip_docs = alias_passthrough_columns(docs, "text").withColumn(
        "coded", codec.round_trip("text")
    )
    encoded_docs = round_trip_docs.selectExpr(
        "*",
        "coded.token_ids",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "coded.decoded = binary(coalesce(text, '')) AS decodes_back",
    )
    return restore_columns(
        encoded_docs, docs, "token_ids", "n_tokens", "decodes_back"
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def materialize_stages(spark: SparkSession, sf_dir: str, root: str) -> dict[str, str]:
    """Materialize any incomplete stages under ``root`` and return every stage's output path.

    Outputs are keyed by a fingerprint of the input files, so new or modified input triggers a full rebuild.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    fingerprint = _input_fingerprint(spark, sf_dir)
    stage_paths = {}
    for name, stage in STAGES:
        stage_dir = VersionedDirectory(spark, f"{root}/input-{fingerprint}/{name}")
        if not stage_dir.finished():
            stage_dir.write(stage(spark, docs, sf_dir))
        stage_paths[name] = stage_dir.latest()
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in a new shared scratch directory and return the tokenized documents."""
    *_, tokens_path = materialize_stages(
        spark, sf_dir, new_scratch_path(spark)
    ).values()
    return spark.read.parquet(tokens_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's document count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder that holds the documents and the benchmark"
    )
    parser.add_argument(
        "--root", required=True, help="shared folder that keeps the stages between runs"
    )
    args = parser.parse_args(argv)
    spark = session_builder("corpus-pipeline").getOrCreate()
    for name, path in materialize_stages(spark, args.data_dir, args.root).items():
        print(f"{name:16}{spark.read.parquet(path).count():>14}  {path}")


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    table_paths = [table.path(sf_dir) for table in (DOCUMENTS, BENCHMARK)]
    files = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


if __name__ == "__main__":
    main()
