"""End-to-end tests for the corpus pipeline. All documents are synthetic."""

import pytest

import corpus_pipeline
from eventlens.llm import joins
from eventlens.llm.tables import SCHEMAS
from eventlens.session import materialize
from eventlens.sources.tables import create_literal_df
from tests.llm.corpus import make_documents_df, random_words


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        create_literal_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, -1])
def test_each_stage_removes_expected_documents(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    long_text = " ".join(random_words(0, 50_000))
    benchmark_text = " ".join(random_words(1, 12))
    corpus = [
        (1, "you idiot, you moron"),
        (2, "an exact copy"),
        *[(3, "an exact copy")] * 2,
        (4, long_text),
        (5, long_text.upper()),
        (6, f"it asks: {benchmark_text}"),
        (7, None),
        (8, ""),
        (None, "a clean text without an id"),
    ]
    data_dir = write_tables(
        spark, tmp_path, labels=[(1, 1), (2, 0)], benchmark=[(0, benchmark_text)]
    )
    docs_df = make_documents_df(
        spark, [(*row, None, None, None) for row in corpus], SCHEMAS["documents"]
    )
    input_columns = docs_df.columns
    ids_after_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_after_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.select("doc_id").collect())
        )
    assert ids_after_stage == [
        [0, 2, 3, 3, 4, 5, 6, 7, 8],
        [0, 3, 4, 5, 6, 8],
        [0, 3, 4, 6, 8],
        [0, 3, 4, 8],
        [0, 3, 4],
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    result_df = corpus_pipeline.run_pipeline(spark, data_dir, f"{data_dir}/out")
    assert result_df.count() == 0 and result_df.columns[-1] == "copy_no"
    output_dirs = {path.name for path in (tmp_path / "out").iterdir()}
    assert output_dirs == dict(corpus_pipeline.STAGES).keys()
