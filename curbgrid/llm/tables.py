"""Corpus table schemas and tokenizer path resolution."""

import os
from pathlib import Path

from curbgrid.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    costly_rows=True,
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name
