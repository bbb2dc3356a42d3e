"""Entry points that run each corpus operator with production settings on ``(spark, data_dir)``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    row_number,
    sha2,
    size,
    sort_array,
    transform,
)

from eventlens.llm import language, mixing, toxicity, url_filter
from eventlens.llm.decontamination import find_contamination
from eventlens.llm.exact_dedup import find_exact_duplicates
from eventlens.llm.secret_scan import DETECTORS, scan_secrets
from eventlens.llm.simhash import find_near_duplicates
from eventlens.llm.substring_dedup import remove_repeated_passages
from eventlens.llm.tables import in_fold, read
from eventlens.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def build_default_mix(documents: DataFrame) -> DataFrame:
    """Build a corpus-sized mix with source weights cycling 1, 2, 3 in order of source name."""
    sizes = mixing.compute_document_sizes(documents)
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = (
        sizes.select("source").distinct().withColumn("weight", source_index % 3 + 1)
    )
    return mixing.mix_sources(sizes, weights, budget=1.0, max_repeats=3)


def fit_default_lexicon(documents: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """Fit a toxicity lexicon on four of five label folds, holding out the fifth for testing."""
    return toxicity.fit_lexicon(documents, labels.filter(~in_fold(0, 5)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document."""
    return build_default_mix(read(spark, data_dir, "documents")).drop("key")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return find_exact_duplicates(
        read(spark, data_dir, "documents"), keep="largest"
    ).drop("key")


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = language.fit_language_model(documents.filter(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, using ``doc_id`` as the repository and ``source`` as owner.

    The span of an assignment runs from its keyword to the end of its value.
    """
    documents = read(spark, data_dir, "documents")
    detectors = [
        replace(detector, whole_match=not detector.speculative)
        for detector in DETECTORS
    ]
    scanned = scan_secrets(
        documents, repository="doc_id", owner="source", detectors=detectors
    )
    base_kinds = [detector.kind for detector in DETECTORS if not detector.speculative]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        format_spans(filter_findings("verdict", "example")).alias("example_spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that each document repeats from a document with a smaller id."""
    return remove_repeated_passages(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with the default lexicon."""
    documents = read(spark, data_dir, "documents")
    lexicon = fit_default_lexicon(documents, read(spark, data_dir, "labels"))
    scored = toxicity.score_documents(documents, lexicon)
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    pages = read(spark, data_dir, "pages")
    labelled = url_filter.label_by_rules(pages, URL_RULES)
    model = url_filter.fit_url_model(
        labelled, url_filter.UrlFeatures(top_level_domain=False)
    )
    return url_filter.filter_urls(pages, model, URL_RULES)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    documents = read(spark, data_dir, "documents")
    return find_near_duplicates(documents, shingle_words=3, max_distance=2).drop("key")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 10-gram overlap with the benchmark and summarize matched items."""
    documents = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )
