"""End-to-end tests of the pipeline stages on a corpus with injected bad documents."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    assert_other_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wardline.llm.__main__ import main
from wardline.llm.queries import read_documents
from wardline.operators.scratch import written


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = [
        (i, generate_text(i, 100 + i, language), language)
        for i, language in enumerate(["en", "de"] * 40)
    ]
    clean += [
        (90, generate_text(90, 40_000), "en", None),
        (91, generate_text(91, 90, "de"), None, None),
        (None, generate_text(92, 90)),
    ]
    unreadable = [(100, None), (101, ""), (102, "12 + 34 " * 40)]
    low_quality = [
        (200, generate_text(200, 20)),
        (201, "the ing " * 80),
        (202, generate_text(202, 90).replace(" ", "### ")),
    ]
    duplicates = [(300, clean[4][1]), (301, clean[6][1] + " the end"), clean[8]]
    docs_df = with_conflicting_columns(
        documents(spark, clean + unreadable + low_quality + duplicates)
    )

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages,
        [clean + low_quality + duplicates, clean + duplicates, clean],
        strict=True,
    ):
        input_dtypes, docs_df = docs_df.dtypes, written(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == input_dtypes
        assert Counter(row[:2] for row in docs_df.collect()) == Counter(
            row[:2] for row in expected
        )
    assert_other_columns_unchanged(docs_df)
    assert {
        chunk.doc_id for chunk in pack_stage(spark, docs_df, str(tmp_path)).collect()
    } == {row[0] for row in clean}


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_runs_query(spark, small_dir, tmp_path):
    main(["shard_manifest", "--data", small_dir, "--out", str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == read_documents(spark, small_dir).count()
    )
