"""Test that each pipeline stage applies its filter and clean documents pass through unchanged."""

from pyspark.sql import functions as F

import corpus_pipeline
from quayline.llm import queries
from quayline.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import collect_tuples


def test_each_stage_drops_expected_documents(spark):
    passage = generate_text(50, 60)
    rows = [
        (1, "Clean  text\nin two lines " + generate_text(1, 80)),
        (2, "12345 !!"),
        (3, generate_text(3, 90)),
        (4, generate_text(3, 90).upper()),
        (5, generate_text(5, 3_000)),
        (6, generate_text(5, 3_000) + " more"),
        (7, f"{generate_text(7, 200)} {passage}"),
        (8, f"{passage} {generate_text(8, 200)}"),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {
            "lang": F.when(F.col("doc_id") > 1, "en"),
            "n_chars": F.lit(None).cast("bigint"),
        }
    )
    docs = add_conflicting_columns(docs)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, ""))
        assert filtered_df.dtypes == docs.dtypes
        dropped_df = (
            docs.select("doc_id")
            .exceptAll(filtered_df.select("doc_id"))
            .orderBy("doc_id")
        )
        docs, dropped_ids[name] = filtered_df, [
            row.doc_id for row in dropped_df.collect()
        ]
    assert dropped_ids == {
        "language_id": [None, 2, 901, 902, 903],
        "exact_dedup": [3, 904],
        "simhash_near_dedup": [6],
        "substring_dedup": [],
    }
    texts = dict(collect_tuples(docs, "doc_id", "text"))
    assert (texts[1], texts[7], texts[8]) == (
        rows[0][1],
        generate_text(7, 200) + " ",
        generate_text(8, 200),
    )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    assert (
        corpus_pipeline.pack(spark, docs, "").filter("start = 0").count()
        == docs.count()
    )


def test_run_packs_output_of_last_filter_stage(spark, data_dirs, tmp_path):
    pieces = corpus_pipeline.run(spark, data_dirs["small"], str(tmp_path))
    filtered_df = spark.read.parquet(str(tmp_path / "substring_dedup"))
    assert set(collect_tuples(pieces, "doc_id")) == set(
        collect_tuples(filtered_df, "doc_id")
    )
    documents = queries.read_table(spark, data_dirs["small"], "documents")
    assert 0.75 < filtered_df.count() / documents.count() < 1


def test_handles_empty_corpus(spark, data_dirs, tmp_path):
    documents = queries.read_table(spark, data_dirs["small"], "documents")
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_substring_dedup_shuffles_texts_once(tuned, data_dirs):
    spark = tuned({"spark.sql.autoBroadcastJoinThreshold": -1})
    documents = queries.read_table(spark, data_dirs["small"], "documents")
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, documents, "")
    assert deduped_df.collect()
    assert (
        "ReusedExchange [doc_id"
        in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
