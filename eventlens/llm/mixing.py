"""Mix sources to target weights by entropy balancing.

Among all sampling rates that meet each source's token target, entropy balancing selects those
closest in relative entropy to sampling every document once (Hainmueller, 2012). The solution is

    rate = min(max_repeats, exp(source multiplier * document size)),

so the rates of longer documents change the most. The multipliers minimise a convex dual. Each
Newton step computes the gradient and Hessian in one Spark aggregation; the Hessian is diagonal
because each document has a single source. Rates are then rounded to integer copy counts.

Fitting runs on histogram cells, one per (source, document size) pair. A source with n tokens has
fewer than sqrt(2n) cells, regardless of its document count.
"""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    regexp_count,
    row_number,
    signum,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from eventlens.functions.columns import explode_range, named_struct, total
from eventlens.llm.documents import document_key, text_or_empty
from eventlens.llm.joins import broadcast_if_small
from eventlens.llm.text import WORD_PATTERN
from eventlens.session import materialize

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
_ROWS_PER_TASK = 200_000
# Number of hash buckets per cell; documents are ranked separately within each bucket.
_NUM_BUCKETS = 1024
# Multiplier that makes sampling rates underflow to zero.
_EXCLUDED_MULTIPLIER = -1000.0


def compute_document_sizes(
    documents: DataFrame, size: Column | None = None
) -> DataFrame:
    """Return each document's ``key``, ``source`` and ``size`` (word count by default)."""
    if size is None:
        size = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    size = greatest(size.cast("long"), lit(0))
    return materialize(
        documents.select(document_key().alias("key"), "source", size.alias("size"))
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    ``sizes`` is the output of ``compute_document_sizes``. The token budget, ``budget`` times the
    corpus size, is split in proportion to each ``source``'s ``weight`` in ``weights``. Targets are
    capped at ``max_repeats`` times the source size, and the excess is redistributed to the other
    sources by weight. A source's sampled token count differs from its target by at most half the
    size of its largest document.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``,
    ``source``, ``rate``, ``copies`` and ``key``. Null is treated as a regular source, and sources
    without a positive weight get no copies. Null and empty texts have size 0 and get no copies.
    Duplicate rows count as separate documents, and ties are broken by a seeded hash so that
    results are deterministic. Empty input produces an empty result.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "budget must not be negative, and max_repeats must be at least 1"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    documents = sizes.select("key", source_key, "size")
    cells = _materialize_compacted(
        documents.groupBy("origin", "size").agg(count("*").alias("n"))
    )
    source_weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    targets = _compute_token_targets(
        _compute_source_stats(cells).join(source_weights, "origin", "left"),
        budget,
        max_repeats,
    )
    rates = cells.join(_solve_dual(cells, targets, max_repeats), "origin").select(
        "origin",
        "size",
        "n",
        "source_size",
        "target",
        _sampling_rate(max_repeats).alias("rate"),
    )
    with_quota = rates.withColumn("quota", lit(0).cast("long"))
    quotas = with_quota.groupBy("origin").applyInPandas(
        _round_source_quotas, with_quota.schema
    )
    return _allocate_copies(documents, quotas, seed).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "origin.source",
        "rate",
        "copies",
        "key",
    )


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus with one row per document copy, numbered from 1 in ``copy_no``.

    All other columns are preserved; an existing ``copy_no`` column is replaced.
    """
    source_hash = xxhash64("source")
    copy_counts = mix.groupBy(
        named_struct(key=col("key"), source=source_hash).alias("name")
    ).agg(F.sum("copies").alias("copies"), count("*").alias("rows"))
    overrides = materialize(copy_counts.where("copies != 1 OR rows > 1"))
    join_key = named_struct(key=document_key(), source=source_hash).alias("name")
    keyed_documents = documents.drop("copy_no").select(
        join_key, struct("*").alias("row")
    )
    with_copies = keyed_documents.join(
        broadcast_if_small(overrides), "name", "left"
    ).fillna(1, ["copies", "rows"])
    if not overrides.where("rows > 1").isEmpty():
        duplicate_groups = with_copies.where("rows > 1").groupBy(
            "name", "copies", "rows"
        )
        deduplicated = duplicate_groups.agg(min_by("row", to_json("row")).alias("row"))
        with_copies = with_copies.where("rows = 1").unionByName(deduplicated)
    return with_copies.where("copies > 0").select(
        "row.*", explode_range(1, col("copies")).alias("copy_no")
    )


def _materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize a frequently read DataFrame, repartitioned according to its row count."""
    materialized = materialize(df)
    return materialize(materialized.repartition(_estimate_num_partitions(materialized)))


def _estimate_num_partitions(df: DataFrame) -> int:
    return df.count() // _ROWS_PER_TASK + 1


def _deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return total(value.cast("decimal(38,12)")).cast("double")


def _compute_source_stats(cells: DataFrame) -> DataFrame:
    size = col("size")
    tokens = col("n") * col("size")
    return cells.groupBy("origin").agg(
        F.sum(tokens).alias("source_size"),
        F.min(when(size > 0, size)).alias("shortest"),
        F.max(size).alias("longest"),
        try_divide(
            _deterministic_sum(tokens * size.cast("double")), F.sum(tokens)
        ).alias("typical"),
    )


def _compute_token_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's token target by water-filling.

    The tokens per unit of weight increase until the budget is fully allocated or every source
    with a positive weight reaches its cap.
    """
    sources = _materialize_compacted(
        sources.withColumn("weight", greatest("weight", lit(0.0)))
    )
    weight = col("weight")
    token_cap = col("source_size") * max_repeats
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= token_cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            total("source_size"),
            total(when(is_capped, token_cap)),
            _deterministic_sum(when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            (budget * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, token_cap.cast("double"))
            )
        tokens_per_weight = next_tokens_per_weight


def _sampling_rate(max_repeats: int) -> Column:
    uncapped_rate = exp(col("multiplier") * col("size"))
    return when(
        col("size") > 0, least(uncapped_rate, lit(float(max_repeats)))
    ).otherwise(0.0)


def _solve_dual(cells: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Run Newton's method on all sources at once until expected token counts match the targets."""
    num_partitions = _estimate_num_partitions(targets)
    state = _initialize_multipliers(targets, max_repeats)
    expected_tokens = col("n") * col("size") * _sampling_rate(max_repeats)
    curvature = when(
        _sampling_rate(max_repeats) < max_repeats, expected_tokens * col("size")
    )
    for _ in range(_MAX_ITERATIONS):
        derivatives = (
            cells.join(broadcast_if_small(state), "origin")
            .groupBy(*state.columns)
            .agg(
                _deterministic_sum(expected_tokens).alias("expected"),
                _deterministic_sum(curvature).alias("hessian"),
            )
        )
        state = materialize(_newton_step(derivatives).coalesce(num_partitions))
        if state.where(~col("settled")).isEmpty():
            return state
    raise ArithmeticError(
        f"entropy balancing did not converge in {_MAX_ITERATIONS} steps"
    )


def _initialize_multipliers(targets: DataFrame, max_repeats: int) -> DataFrame:
    """Initialize each source's multiplier, with bounds from its shortest and longest documents."""
    target = col("target")
    log_ratio = log(try_divide("target", "source_size"))
    bounds = [log_ratio / col("shortest"), log_ratio / col("longest")]
    multiplier = (
        when(target <= 0, _EXCLUDED_MULTIPLIER)
        .when(target >= col("source_size") * max_repeats, math.log(max_repeats) + 1)
        .otherwise(log_ratio / col("typical"))
    )
    return targets.select(
        "origin",
        "source_size",
        "target",
        multiplier.alias("multiplier"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
    )


def _newton_step(derivatives: DataFrame) -> DataFrame:
    """Apply one Newton step, falling back to geometric bisection if it would leave the bounds."""
    multiplier = col("multiplier")
    gradient = col("expected") - col("target")
    is_converged = F.abs(gradient) <= _TOLERANCE * greatest("target", lit(1.0))
    low = when(gradient < 0, multiplier).otherwise(col("low"))
    high = when(gradient > 0, multiplier).otherwise(col("high"))
    newton_estimate = multiplier - try_divide(gradient, "hessian")
    midpoint = signum(high) * sqrt(low * high)
    next_multiplier = when(is_converged, multiplier).when(
        (newton_estimate > low) & (newton_estimate < high), newton_estimate
    )
    return derivatives.select(
        "origin",
        "source_size",
        "target",
        next_multiplier.otherwise(midpoint).alias("multiplier"),
        low.alias("low"),
        high.alias("high"),
        is_converged.alias("settled"),
    )


def _round_source_quotas(cells: pd.DataFrame) -> pd.DataFrame:
    """Round each cell's quota to an integer, carrying the rounding error to shorter documents."""
    cells = cells.sort_values("size", ascending=False)
    expected_tokens = cells["n"] * cells["size"] * cells["rate"]
    residual = cells["target"].iloc[0] - expected_tokens.sum()
    quotas = []
    for n, size, rate in zip(cells["n"], cells["size"], cells["rate"], strict=True):
        residual += n * size * rate
        quota = min(
            max(round(residual / max(size, 1)), n * math.floor(rate)),
            n * math.ceil(rate),
        )
        residual -= quota * size
        quotas.append(quota)
    return cells.assign(quota=quotas)


def _allocate_copies(documents: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Distribute each cell's quota round-robin across its documents in a seeded random order."""
    cell_keys = ["origin", "size"]
    bucket_keys = ["origin", "size", "lot"]
    seeded_hash = xxhash64("key", lit(seed))
    documents = documents.withColumn("lot", pmod(seeded_hash, lit(_NUM_BUCKETS)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*cell_keys).orderBy("lot")
    ) - col("count")
    buckets = (
        documents.groupBy(*bucket_keys)
        .count()
        .withColumn("ahead", bucket_offset)
        .join(quotas, cell_keys)
    )
    ranked = documents.withColumn(
        "turn", row_number().over(Window.partitionBy(*bucket_keys).orderBy(seeded_hash))
    )
    copies = expr("quota DIV n + CAST(ahead + turn <= quota % n AS BIGINT)")
    return ranked.join(buckets, bucket_keys).withColumn("copies", copies)
