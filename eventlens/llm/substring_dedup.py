"""Deduplicate passages across documents, keeping each in the document with the smallest id.

Exact and near-duplicate paragraphs are found with MinHash LSH, and removed in full when a
consecutive run of them reaches the minimum passage length. This misses passages embedded in the
middle of a paragraph or with different line breaks. Those are found with a sliding-window MinHash
and removed at their exact boundaries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, collect_list, when
from pyspark.sql.pandas.types import from_arrow_type

from eventlens.llm.documents import select_keyed_texts, valid_utf8_text
from eventlens.llm.paragraphs import LshConfig, cluster_paragraphs
from eventlens.llm.passages import find_repeated_passages
from eventlens.session import session_settings

# Each step of the search ends in a checkpoint, so its shuffle files are safe to delete afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, lsh_config: LshConfig | None = None
) -> DataFrame:
    """Remove passages that a document repeats from an earlier document (one with a smaller id).

    A line is a duplicate if its cluster of similar lines contains one from an earlier document; a
    short line can also match on its ``min_words``-word context window. Consecutive duplicate lines
    are removed if they total at least ``min_words`` words. Any other word is removed if and only
    if it lies within ``min_words`` consecutive words that also occur in an earlier document. Words
    are split on ASCII whitespace and compared with A-Z lowercased.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_words`` and
    ``removed_spans`` (code points in the original text, end exclusive). Null texts become empty.
    Rows with a null id are excluded from matching, and rows with the same id are not deduplicated
    against each other. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    lsh_config = lsh_config or LshConfig()
    texts = select_keyed_texts(documents)
    texts_with_id = select_keyed_texts(documents.where(col("doc_id").isNotNull()))
    with session_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        passages = find_repeated_passages(texts, min_words, lsh_config.shingle_words)
        clustered = cluster_paragraphs(texts_with_id, min_words, lsh_config)
    duplicate_lines = clustered.where("key.doc_id > keep_id")
    duplicate_spans = duplicate_lines.unionByName(passages, allowMissingColumns=True)
    span = array("start", "end")
    is_line = col("keep_id").isNotNull()
    spans_by_doc = duplicate_spans.groupBy("key").agg(
        collect_list(when(is_line, span)).alias("lines"),
        collect_list(when(~is_line, span)).alias("passages"),
    )

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(
        batch: pa.Array, lines: pa.Array, passages: pa.Array
    ) -> pa.Array:
        rows = zip(batch, lines, passages, strict=True)
        results = [
            _remove_spans(text.as_py(), a.values, b.values, min_words)
            for text, a, b in rows
        ]
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    removal_result = remove_spans_udf(valid_utf8_text(), "lines", "passages")
    deduplicated = texts.join(spans_by_doc, "key", "left").withColumn(
        "edit", removal_result
    )
    return deduplicated.select("key.doc_id", "edit.*")


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _build_coverage_mask(ranges: pa.Array, num_words: int) -> np.ndarray:
    """Return a boolean mask of the words covered by any of the ranges, which may overlap."""
    bounds = ranges.flatten().to_numpy().reshape(-1, 2).clip(0, num_words)
    start_counts, end_counts = (
        np.bincount(offsets, minlength=num_words + 1) for offsets in bounds.T
    )
    return np.cumsum(start_counts - end_counts) > 0


def _remove_spans(
    text: str, lines: pa.Array | None, passages: pa.Array | None, min_words: int
) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove passages and line runs of at least ``min_words`` words; keep adjacent whitespace."""
    if not lines and not passages:
        return text, 0, []
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_spans = _find_true_runs(
        (code_points != ord(" "))
        & ((code_points < ord("\t")) | (code_points > ord("\r")))
    )
    removal_mask = _build_coverage_mask(passages, len(word_spans))
    for start, end in _find_true_runs(_build_coverage_mask(lines, len(word_spans))):
        if end - start >= min_words:
            removal_mask[start:end] = True
    run_starts, run_ends = _find_true_runs(removal_mask).T
    starts = word_spans[run_starts, 0].tolist()
    ends = word_spans[run_ends - 1, 1].tolist()
    remaining_text = "".join(
        text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)
    )
    return (
        remaining_text,
        int((run_ends - run_starts).sum()),
        list(zip(starts, ends, strict=True)),
    )
