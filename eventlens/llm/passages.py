"""Find the exact word spans that a document shares verbatim with a document of smaller id.

Comparing every sliding window would shuffle one row per word. Instead, each window gets a single
MinHash, whose position selects an excerpt covering about two thirds of the window (Groot Koerkamp
and Pibiri, 2024). Identical windows select identical excerpts regardless of offset, and adjacent
windows usually select the same one. An excerpt's context is the span of all windows containing it.

* If an excerpt occurs in no other document, its windows cannot be duplicates.
* If a context occurs in an earlier document, the whole context is a duplicate.
* The remaining cases are shared excerpts with different contexts, such as at passage boundaries.
  Only their windows are compared individually.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    min_by,
    struct,
    when,
)

from eventlens.llm.text import hash_shingles, iter_utf8_texts, hash_words
from eventlens.session import materialize

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_OCCURRENCES_SCHEMA = (
    "doc_id long, checksum long, digest long, context long, "
    "is_repeat boolean, varies boolean, stays_apart boolean, start_list array<int>"
)


class _TextSegments(NamedTuple):
    """Segments of one text. Segments with the same ``digest`` are compared by ``context`` hash."""

    start: np.ndarray
    digest: np.ndarray
    context: np.ndarray


@dataclass(frozen=True)
class _WindowLayout:
    """Layout of the sliding windows of ``size`` words and the excerpts sampled from them."""

    size: int
    shingle_words: int

    @property
    def stride(self) -> int:
        return (self.size - self.shingle_words + 1) // 3

    @property
    def reach(self) -> int:
        """Number of words a context extends beyond each end of its excerpt."""
        return self.size - 2 * self.stride - self.shingle_words

    def excerpts(self, words: list[bytes]) -> _TextSegments:
        shingles = hash_shingles(hash_words(words), self.shingle_words)
        starts = self._picked(shingles)
        prefix_sums = np.cumsum(shingles)
        digests = (
            prefix_sums[starts + 2 * self.stride]
            - prefix_sums[starts]
            + shingles[starts]
        )
        contexts = _extract_spans(words, starts - self.reach, starts + self.size)
        hashes = b"".join(map(xxhash.xxh3_64_digest, contexts))
        return _TextSegments(
            starts, digests.view(np.int64), np.frombuffer(hashes, np.int64)
        )

    def around(
        self, words: list[bytes], excerpt_starts: pa.ListScalar
    ) -> _TextSegments:
        """Return every window that contains one of the excerpts.

        Each window's 128-bit hash is split into the ``digest`` and ``context`` fields.
        """
        starts = np.asarray(excerpt_starts.values)[:, None] - np.arange(self.reach + 1)
        starts = np.unique(starts.clip(0, len(words) - self.size))
        hashes = b"".join(
            map(
                xxhash.xxh3_128_digest,
                _extract_spans(words, starts, starts + self.size),
            )
        )
        return _TextSegments(starts, *np.frombuffer(hashes, np.int64).reshape(-1, 2).T)

    def _picked(self, shingles: np.ndarray) -> np.ndarray:
        """Return the distinct excerpt start positions.

        Each window of ``3 * stride`` shingles selects the offset of its minimum hash, modulo
        ``stride``.
        """
        minimizers = shingles & ~_LOW_32_BITS_MASK | np.arange(
            len(shingles), dtype=np.uint64
        )
        width = 1
        while step := min(width, 3 * self.stride - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        window_starts = np.arange(len(minimizers), dtype=np.uint32)
        is_start = np.zeros(len(shingles), bool)
        is_start[
            window_starts + (minimizers.astype(np.uint32) - window_starts) % self.stride
        ] = True
        return np.flatnonzero(is_start)


def find_repeated_passages(
    texts: DataFrame, min_words: int, shingle_words: int, lot_rows: int = 250_000
) -> DataFrame:
    """Return spans covering exactly the ``min_words``-word windows repeated from a smaller id.

    ``texts`` is the output of ``select_keyed_texts``; rows with a null id are ignored. Each span
    has the document ``key`` and ``start`` and ``end`` word offsets. Spans may overlap and extend
    beyond the bounds of the text. Each task compares segments locally, in chunks of about
    ``lot_rows``, before the shuffle.
    """
    if min_words < shingle_words + 2:
        raise ValueError("min_words must exceed the shingle length by at least 2")
    layout = _WindowLayout(min_words, shingle_words)
    is_repeat = col("is_repeat")
    shared_excerpts = materialize(
        _flag_repeated_segments(texts, layout.excerpts, min_words, lot_rows)
        .where(is_repeat | col("varies"))
        .groupBy("key")
        .agg(
            _collect_start_positions(is_repeat).alias("settled"),
            _collect_start_positions(~is_repeat).alias("doubtful"),
        )
    )
    candidates = texts.join(
        shared_excerpts.where(F.size("doubtful") > 0).drop("settled"), "key"
    )
    verified = _flag_repeated_segments(
        candidates, layout.around, min_words, lot_rows
    ).where(is_repeat)

    def explode_spans(df: DataFrame, starts_col: str, left_padding: int) -> DataFrame:
        exploded = df.select("key", explode(starts_col).alias("at"))
        offset = col("at")
        return exploded.select(
            "key",
            (offset - left_padding).alias("start"),
            (offset + min_words).alias("end"),
        )

    return explode_spans(shared_excerpts, "settled", layout.reach).union(
        explode_spans(verified, "start_list", 0)
    )


def _collect_start_positions(condition: Column) -> Column:
    """Aggregate the start positions of rows matching ``condition`` into a single array."""
    return flatten(collect_list(when(condition, col("start_list"))))


def _extract_spans(
    words: list[bytes], starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Return each word span joined by single spaces, clipped to the bounds of the text."""
    joined = b" ".join([b"", *words, b""])
    space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    byte_starts, byte_ends = (
        space_offsets.take(indices, mode="clip").tolist() for indices in (starts, ends)
    )
    return map(joined.__getitem__, map(slice, byte_starts, byte_ends))


def _flag_repeated_segments(
    texts: DataFrame,
    pieces_of: Callable[..., _TextSegments],
    min_words: int,
    lot_rows: int,
) -> DataFrame:
    """Flag segments repeated from an earlier document, and those whose context ``varies``."""
    occurrences = texts.select("key.*", *texts.columns[1:]).mapInArrow(
        partial(_extract_occurrences, pieces_of, min_words, lot_rows),
        _OCCURRENCES_SCHEMA,
    )
    doc_id = col("doc_id")
    context = col("context")
    by_digest = Window.partitionBy("digest", when(col("stays_apart"), doc_id))
    first_id = F.min(doc_id).over(by_digest)
    first_context = min_by(context, doc_id).over(by_digest)
    repeats_first = (doc_id > first_id) & (context == first_context)
    context_varies = F.max("varies").over(by_digest) | (
        F.min(context).over(by_digest) < F.max(context).over(by_digest)
    )
    return occurrences.select(
        struct("doc_id", "checksum").alias("key"),
        "start_list",
        (col("is_repeat") | repeats_first).alias("is_repeat"),
        context_varies.alias("varies"),
    )


def _extract_occurrences(
    pieces_of: Callable[..., _TextSegments],
    min_words: int,
    lot_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments, passing any columns after the text on to ``pieces_of``."""
    chunk, num_rows = [], 0
    for batch in batches:
        ids, checksums, texts, *extra_columns = batch.columns
        documents = zip(
            ids.tolist(),
            checksums.tolist(),
            iter_utf8_texts(texts),
            *extra_columns,
            strict=True,
        )
        for doc_id, checksum, text, *extra_args in documents:
            if doc_id is None or len(words := text.lower().split()) < min_words:
                continue
            segments = pieces_of(words, *extra_args)
            chunk.append((doc_id, checksum, *segments))
            if (num_rows := num_rows + len(segments.start)) >= lot_rows:
                yield from _compare_chunk(chunk)
                chunk, num_rows = [], 0
    if chunk:
        yield from _compare_chunk(chunk)


def _compare_chunk(chunk: list[tuple]) -> list[pa.RecordBatch]:
    """Flag repeats within a chunk and pick one representative document per digest.

    This limits skew: a frequent digest adds only one row per chunk to its shared window partition.
    """
    ids, checksums, starts, digests, contexts = zip(*chunk, strict=True)
    counts = list(map(len, starts))
    segments = pd.DataFrame(
        {
            "doc_id": np.repeat(ids, counts),
            "checksum": np.repeat(checksums, counts),
            "digest": np.concatenate(digests),
            "context": np.concatenate(contexts),
        }
    )
    first_id = segments.groupby(["digest", "context"], sort=False)["doc_id"].transform(
        "min"
    )
    contexts_by_digest = segments.groupby("digest", sort=False)["context"]
    min_context = contexts_by_digest.transform("min")
    is_repeat = segments["doc_id"] > first_id
    flagged = segments.assign(
        is_repeat=is_repeat,
        varies=min_context < contexts_by_digest.transform("max"),
        stays_apart=is_repeat | (segments["context"] > min_context),
    )
    table = pa.table({**flagged, "start": np.concatenate(starts).astype(np.int32)})
    per_document = table.group_by(list(flagged), use_threads=False)
    return per_document.aggregate([("start", "list")]).to_batches()
