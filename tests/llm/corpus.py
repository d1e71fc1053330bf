"""Synthetic texts and pure-Python reference implementations for testing the corpus operators."""

import random
import re
import string
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid import llm
from tests.frames import create_df

# Synthetic edge cases for tokenizers and splitters: whitespace, control characters, emoji and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c ",
    "x",
    "It's  they'LL 12,345.6  \n\n  done   ",
    "naïve Ünïcödé ÉÈ İı ß \u00a0\u2003\x85\x1c\x00 e\u0301",
    "日本語のテキスト 𝒳𝒴 👩‍👩‍👧 \ufffd",
    "<|endoftext|> <s></s><unk> ▁ \\ [INST]",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    seed: object, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate ``num_words`` space-separated random words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with ``doc_id`` numbered from 0."""
    return create_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal "mine" column for each column name the package uses, plus a few edge-case names."""
    source = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    used_names = set(re.findall(r'(?: AS |alias\("|withColumn\(")([a-z_0-9]+)', source))
    names = [
        *sorted(used_names - set(df.columns)),
        "_carried_0",
        "_slot",
        "_their_doc_id",
        "a.b c",
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, ordered by ``doc_id``."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values, strict=True))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, min(len(words), 1)))
    }
