"""Word and shingle helpers that run on executors."""

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Matches a word delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# There are no letters at or above this code point.
_LETTER_CODE_POINT_LIMIT = 0x34000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Lazily yield each text in a batch as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Compute cheap 32-bit hashes for finding candidates, which are later verified on the words."""
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine word hashes into one hash per shingle of ``length`` consecutive words."""
    num_shingles = max(len(word_hashes) - length + 1, 0)
    shingles = np.ones(num_shingles, np.uint64)
    for offset in range(length):
        shingles += word_hashes[offset : offset + num_shingles]
        shingles *= _HASH_MULTIPLIER
    return shingles ^ shingles >> np.uint64(32)


def build_translation_table(replace: Callable[[str], str]) -> np.ndarray:
    """Build a lookup table from a function that maps each character to at most one character."""
    code_points = [
        ord(replace(chr(code_point)) or "\0")
        for code_point in range(_LETTER_CODE_POINT_LIMIT)
    ]
    return np.array([*code_points, ord(" ")], "<u4")


def translate(text: str, table: np.ndarray) -> str:
    """Apply a translation table; much faster than ``str.translate`` on non-ASCII text."""
    code_points = table.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    return code_points.tobytes().decode("utf-32-le").replace("\0", "")
