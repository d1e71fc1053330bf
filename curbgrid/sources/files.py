"""File system utilities that Spark's readers and writers don't provide."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` so that all readers resolve it to the same location."""
    file_system, hadoop_path = _hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    file_system, hadoop_path = _hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def ensure_dir(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    file_system, hadoop_path = _hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def encode_file_name(name: str) -> str:
    """Encode a file name to prevent path traversal and stop Spark treating it as hidden or compressed.

    Safe names are unchanged; others are percent-encoded, which ``decode_file_name_sql`` reverses.
    """
    hidden_or_compressed = (
        r"\A[._]|\.(?=(?:gz|bz2|deflate|lz4|snappy|zstd?|gzip|_COPYING_)\Z)"
    )
    encoded = quote(name, safe="") or "%"
    return re.sub(hidden_or_compressed, lambda match: f"%{ord(match[0]):02X}", encoded)


def decode_file_name_sql(file_name: str = "_metadata.file_name") -> str:
    """Return a SQL expression that recovers the file name originally passed to ``write_text_files``.

    Spark's file metadata adds a second layer of percent-encoding.
    """
    stored_name = f"url_decode(replace({file_name}, '+', '%2B'))"
    return f"IF({stored_name} = '%', '', coalesce(try_url_decode(replace({stored_name}, '+', '%2B')), {stored_name}))"


def write_text_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``body``, byte for byte, to the file ``file_name`` in ``folder``.

    Spark's text writer generates its own names and appends newlines, so executors write these files
    directly. Each is written to a temporary path and renamed when complete, making retries idempotent.
    """
    ensure_dir(files.sparkSession, folder)
    scheme, _, location = qualify_path(files.sparkSession, folder).partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(row["body"])
                file_system.move(
                    temp_path, f"{root}/{encode_file_name(row['file_name'])}"
                )
            yield batch.select(["file_name"])

    contents = files.selectExpr("file_name", "binary(body) AS body")
    contents.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()
