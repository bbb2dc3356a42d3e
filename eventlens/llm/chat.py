"""Tokenize conversations into token ids and loss masks.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Role and text are encoded
separately and the markers are inserted as reserved ids, so no token spans a boundary and input
text cannot inject one. Special tokens inside texts are also escaped to keep decoded output safe.
"""

import base64
import hashlib
import itertools
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventlens.llm.documents import valid_utf8_text
from eventlens.llm.joins import broadcast_if_small
from eventlens.session import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Special tokens are assigned ids after the base vocabulary, in this order.
SPECIAL_TOKENS = ("<|endoftext|>", TURN_START, TURN_END)
# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPECIAL_TOKEN_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(token[1:]) for token in SPECIAL_TOKENS)}))"
)
_TO_ESCAPE = re.compile(f"<{_SPECIAL_TOKEN_LOOKAHEAD}")
_ESCAPED = re.compile(rf"<\\{_SPECIAL_TOKEN_LOOKAHEAD}")
# BPE merging is quadratic in the length of an unbroken run, so long runs are encoded in chunks.
_LONG_RUN_PATTERN = re.compile(r"(\S{1000}|\s{1000})")
_TURNS_PER_BLOCK = 16
# Range partitioning samples its keys to pick boundaries, so the text key is truncated to this size.
_BOUND_CHARS = 200
_ROWS_PER_BATCH = 1000

_TOKENIZED_CHAT_TYPE = pa.struct(
    {"token_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())}
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
    }
)


def load_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read a tiktoken rank file; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    entries = map(bytes.split, file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_chat_encoding(vocabulary: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tiktoken encoding from the vocabulary, with reserved ids for the special tokens."""
    special_ids = dict(
        zip(SPECIAL_TOKENS, itertools.count(max(vocabulary.values()) + 1))
    )
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary,
        special_tokens=special_ids,
    )


def escape_special_tokens(text: str) -> str:
    """Insert a backslash after the ``<`` of each special token, including already escaped ones."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape_special_tokens(text: str) -> str:
    return _ESCAPED.sub("<", text)


def format_chats(
    turns: DataFrame,
    vocabulary: dict[bytes, int],
    trained_roles: Sequence[str] = ("assistant",),
    train_on_turn_end: bool = False,
    part_bytes: int = 4_000_000,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

    Returns ``conv_id``, ``part``, ``token_ids`` and a ``loss_mask`` that covers the texts of
    ``trained_roles``, plus their end markers if ``train_on_turn_end`` is set. A conversation
    normally produces one row, with ``part`` 0 and ``is_whole`` true. Only conversations larger
    than ``part_bytes`` are split, always at turn boundaries.

    Rows are ordered by turn (nulls last), then by role and text. A null role or text is treated as
    empty, duplicate rows become repeated turns, and null ids form one conversation. Other columns
    are ignored, and empty input returns no rows.
    """

    @arrow_udf(from_arrow_schema(pa.schema(_TOKENIZED_CHAT_TYPE)))
    def tokenize_chats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = partial(
            _tokenize_turns,
            build_chat_encoding(vocabulary),
            trained_roles,
            train_on_turn_end,
        )
        for conversations in batches:
            yield pa.array(
                [tokenize(chat.as_py()) for chat in conversations], _TOKENIZED_CHAT_TYPE
            )

    turn_struct = struct(col("turn").isNull(), "turn", "role", "text")
    parts = _assign_parts(turns, part_bytes).groupBy("conv_id", "part", "is_whole")
    sorted_turns = parts.agg(sort_array(collect_list(turn_struct)).alias("turns"))
    tokenized = sorted_turns.withColumn("built", tokenize_chats("turns"))
    return tokenized.select("conv_id", "part", "is_whole", "built.*")


def audit_chats(formatted: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Decode formatted conversations and compute counts and hashes of their training content.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text and newline of
    each turn), ``loss_chars`` and ``loss_sha256`` (the unescaped text covered by the loss mask),
    ``formatted_chars``, ``n_tokens`` and ``loss_tokens``. Only split conversations are shuffled,
    and their parts are hashed in order.
    """
    audit = partial(_audit_batches, vocabulary)
    schema = from_arrow_schema(_AUDIT_SCHEMA)
    single_part = formatted.where("is_whole")
    multi_part = formatted.where("NOT is_whole")
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part.mapInArrow(audit, schema).union(
        sorted_parts.mapInArrow(audit, schema)
    )


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign part numbers from a running byte total over turn blocks, without shuffling text."""
    block_key = struct("conv_id", expr(f"turn DIV {_TURNS_PER_BLOCK}").alias("number"))
    rows = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        valid_utf8_text(),
        block_key.alias("block"),
    )
    blocks = rows.groupBy("block").agg(
        F.sum(_turn_size_bytes()).alias("size"), count("*").alias("n")
    )
    size = col("size")
    offset = col("offset")
    is_skewed = col("is_crowded")
    conv_window = Window.partitionBy("block.conv_id")
    block_offsets = blocks.select(
        "block",
        _exclusive_running_sum(
            size, conv_window.orderBy(asc_nulls_last("block.number"))
        ).alias("offset"),
        ((col("n") > _TURNS_PER_BLOCK) & (size > part_bytes)).alias("is_crowded"),
    )
    needs_split = bool_or(is_skewed | (offset >= part_bytes)).over(conv_window)
    split_blocks = materialize(
        block_offsets.withColumn("is_cut", needs_split).where("is_cut").drop("is_cut")
    )
    with_offsets = rows.join(broadcast_if_small(split_blocks), "block", "left")
    if not split_blocks.where(is_skewed).isEmpty():
        skewed_rows = _compute_row_offsets(with_offsets.where(is_skewed))
        with_offsets = with_offsets.where(~is_skewed.eqNullSafe(True)).unionByName(
            skewed_rows
        )
    part = coalesce(floor(offset / part_bytes), lit(0))
    return with_offsets.withColumns({"part": part, "is_whole": offset.isNull()})


def _compute_row_offsets(skewed_rows: DataFrame) -> DataFrame:
    """Compute per-row byte offsets for skewed blocks.

    Tied or null turn numbers can make a block arbitrarily large, so its rows are range-partitioned.
    """
    sort_keys = [asc_nulls_last("turn"), "role"]
    partitioned = skewed_rows.repartitionByRange(
        "block", *sort_keys, substring("text", 1, _BOUND_CHARS)
    )
    rows = materialize(partitioned.withColumn("range", spark_partition_id()))
    range_sizes = rows.groupBy("block", "range").agg(
        F.sum(_turn_size_bytes()).alias("size")
    )
    range_offset = _exclusive_running_sum(
        col("size"), Window.partitionBy("block").orderBy("range")
    )
    range_window = Window.partitionBy("block", "range").orderBy(*sort_keys, "text")
    offset = (
        col("offset")
        + col("ahead")
        + _exclusive_running_sum(_turn_size_bytes(), range_window)
    )
    joined = rows.join(
        range_sizes.select("block", "range", range_offset.alias("ahead")),
        ["block", "range"],
    )
    return joined.withColumn("offset", offset).drop("range", "ahead")


def _turn_size_bytes() -> Column:
    return octet_length("role") + octet_length("text") + len(TURN_START + TURN_END)


def _exclusive_running_sum(size: Column, window: WindowSpec) -> Column:
    return (
        F.sum(size).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - size
    )


def _encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    return list(
        itertools.chain(*map(encoding.encode_ordinary, _LONG_RUN_PATTERN.split(text)))
    )


def _tokenize_turns(
    encoding: tiktoken.Encoding,
    trained_roles: Sequence[str],
    train_on_end: bool,
    turns: list[dict],
) -> dict[str, np.ndarray]:
    start, end, newline = (
        [encoding.encode_single_token(t)] for t in (TURN_START, TURN_END, "\n")
    )
    segments, loss_indices = [], []
    for turn in turns:
        segments += [start, _encode_text(encoding, quote(turn["role"])), newline]
        if turn["role"] in trained_roles:
            loss_indices.append(len(segments))
        segments += [
            _encode_text(encoding, escape_special_tokens(turn["text"])),
            end,
            newline,
        ]
    offsets = np.cumsum([0, *map(len, segments)])
    loss_indices = np.array(loss_indices, np.int64)
    mask_deltas = np.zeros(offsets[-1], np.int8)
    mask_deltas[offsets[loss_indices]] += 1
    mask_deltas[offsets[loss_indices + 1 + train_on_end]] -= 1
    token_ids = np.fromiter(itertools.chain(*segments), np.int32, offsets[-1])
    return {"token_ids": token_ids, "loss_mask": np.cumsum(mask_deltas) > 0}


def _audit_batches(
    vocabulary: dict[bytes, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoding = build_chat_encoding(vocabulary)
    parts = (
        (conv_id.as_py(), np.asarray(token_ids.values), np.asarray(mask.values))
        for batch in batches
        for conv_id, token_ids, mask in zip(
            batch["conv_id"], batch["token_ids"], batch["loss_mask"], strict=True
        )
    )
    audits = (
        {"conv_id": conv_id, **_audit_conversation(encoding, conv_parts)}
        for conv_id, conv_parts in itertools.groupby(parts, itemgetter(0))
    )
    while rows := list(itertools.islice(audits, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _AUDIT_SCHEMA)


def _audit_conversation(encoding: tiktoken.Encoding, parts: Iterable[tuple]) -> dict:
    start_id, end_id = map(encoding.encode_single_token, (TURN_START, TURN_END))
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens"], 0
    )
    for _, ids, mask in parts:
        bounds = zip(
            np.flatnonzero(ids == start_id) + 1,
            np.flatnonzero(ids == end_id),
            strict=True,
        )
        for start, end in bounds:
            turn_tokens = ids[start:end]
            role, _, text = encoding.decode(turn_tokens.tolist()).partition("\n")
            loss_text = unescape_special_tokens(
                encoding.decode(turn_tokens[mask[start:end]].tolist())
            )
            turns_hash.update(
                f"{unquote(role)}\n{unescape_special_tokens(text)}\n".encode()
            )
            loss_hash.update(loss_text.encode())
            counts["n_turns"] += 1
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(encoding.decode(ids.tolist()))
        counts["n_tokens"] += len(ids)
        counts["loss_tokens"] += int(mask.sum())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
