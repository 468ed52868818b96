"""Test the five pipeline stages end to end. The toxic words and the password are synthetic."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import documents, labels, generate_text
from tests.support import assert_same_rows


def run(spark, folder, rows, label_rows) -> list:
    """Run the pipeline and return the input documents followed by each stage's output."""
    input_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_df.write.parquet(f"{folder}/documents.parquet")
    labels(spark, "toxic", label_rows).write.parquet(f"{folder}/labels.parquet")
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    return [
        input_df,
        *(spark.read.parquet(f"{folder}/out/{n}") for n, _ in corpus_pipeline.STAGES),
    ]


def test_each_stage_applies_changes_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        n: generate_text(rng) + " grobnik zlorper" * (n % 4 == 0) for n in range(120)
    }
    texts |= {120: texts[1], 121: f"{texts[2]} more", 122: "my password=n0tre4l"}
    texts |= {123: "", 124: None}
    rows = [*texts.items(), (3, texts[3]), (None, "no id")]
    label_rows = [(n, int(n % 4 == 0)) for n in range(100)]
    input_df, *filtered_dfs, masked_df, packed_df = run(
        spark, tmp_path, rows, label_rows
    )

    expected_ids = [doc_id for doc_id, _ in rows]
    for df, dropped_ids in zip(
        filtered_dfs, (range(0, 120, 4), [1, 3, 123], [121]), strict=True
    ):
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert df.dtypes == input_df.dtypes
        assert_same_rows(df.select("doc_id"), zip(expected_ids))
    changed_df = masked_df.exceptAll(filtered_dfs[-1]).select(
        "doc_id", "text", "n_chars"
    )
    assert_same_rows(changed_df, [(122, "my password=[SECRET]", 20)])
    assert_same_rows(packed_df.select("doc_id"), zip(expected_ids))


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert all(df.isEmpty() for df in run(spark, tmp_path, [], []))
