"""Split texts into pre-tokens, the units within which byte-pair encoding (BPE) applies merges.

Tokenizer libraries classify characters using Unicode 16, while the ``regex`` package follows later
versions. The two would split newer characters differently, so those are replaced with an unassigned
code point during matching to reproduce the tokenizers' behaviour.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Hexadecimal code points added after Unicode 16: letters first, then numbers.
NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""

_NEWER_UNICODE_PATTERN = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{NEWER_UNICODE_RANGES}]"
)
_UNASSIGNED = chr(0xFFFF)


def split_texts(
    texts: pa.Array, pattern: str, batch_size: int
) -> Iterator[Iterable[Sequence[str]]]:
    """Yield each text's matches of ``pattern``, in batches of at most ``batch_size``.

    Null texts have no matches, and invalid UTF-8 bytes are decoded as U+FFFD.
    """
    splitter = regex.compile(pattern)
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    newer_unicode_mask = pc.match_substring_regex(
        binary_texts.view(pa.large_string()), _NEWER_UNICODE_PATTERN
    )
    for encoded, has_newer_unicode in zip(
        binary_texts.to_pylist(), newer_unicode_mask.to_pylist(), strict=True
    ):
        text = encoded.decode(errors="replace")
        if has_newer_unicode or len(text) > batch_size:
            matches = splitter.finditer(
                regex.sub(_NEWER_UNICODE_PATTERN, _UNASSIGNED, text)
                if has_newer_unicode
                else text
            )
            yield batched(
                _slice_by_spans(text, (match.span() for match in matches)), batch_size
            )
        else:
            yield [splitter.findall(text, concurrent=False)]


def _slice_by_spans(text: str, spans: Iterable[tuple[int, int]]) -> Iterator[str]:
    return (text[start:end] for start, end in spans)
