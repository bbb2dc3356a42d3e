"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage passes extra columns through, reads
texts without truncation, treats null text as empty, and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=<shared> corpus_pipeline.py <input> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.decontamination import find_contamination
from eventlens.llm.documents import drop_documents, deduplicate_documents
from eventlens.llm.exact_dedup import find_exact_duplicates
from eventlens.llm.mixing import repeat_documents
from eventlens.llm.queries import fit_default_lexicon, build_default_mix
from eventlens.llm.simhash import find_near_duplicates
from eventlens.llm.tables import read
from eventlens.llm.toxicity import drop_toxic
from eventlens.session import build_session, create_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon fitted on ``labels``. Empty texts are kept."""
    return drop_toxic(docs, fit_default_lexicon(docs, read(spark, sf_dir, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including duplicate rows, keeping the largest id."""
    return deduplicate_documents(docs, find_exact_duplicates(docs, keep="largest"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, keeping the smallest id."""
    return deduplicate_documents(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=2)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a ``benchmark`` item, or the entire item."""
    contamination = find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return drop_documents(docs, contamination.filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the default mix, with one row per copy numbered by ``copy_no``."""
    return repeat_documents(docs, build_default_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet for the next stage to read.

    Each stage writes to a new subdirectory of ``output_dir``, which defaults to a shared scratch
    directory that lasts until the application ends.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="folder that gets one new Parquet table per stage"
    )
    options = parser.parse_args()
    run_pipeline(build_session(), options.input, options.output)
