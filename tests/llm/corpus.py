"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql.functions import lit

from eventlens.sources.tables import create_literal_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "salt",
    "run",
    "score",
    "kept",
    "copies",
    "host",
    "part",
    "a.b",
)


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds are very unlikely to produce a shared passage."""
    rng = random.Random(seed)
    letters = "abcdefghkmnoprstuv"
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(num_words)
    ]


def with_conflicting_columns(df):
    return df.select("*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, rows, schema="doc_id bigint, text string", partitions=3):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, schema).repartition(partitions)
    )


def components(nodes, is_linked) -> dict:
    """Map each node to the smallest node in its connected component, by pairwise comparison."""
    component_ids, nodes = {}, sorted(set(nodes))
    for root in (node for node in nodes if node not in component_ids):
        component_ids[root], frontier = root, [root]
        while frontier:
            current = frontier.pop()
            neighbors = [
                node
                for node in nodes
                if node not in component_ids and is_linked(current, node)
            ]
            component_ids |= dict.fromkeys(neighbors, root)
            frontier += neighbors
    return component_ids


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
