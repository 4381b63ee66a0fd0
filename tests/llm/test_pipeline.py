import corpus_pipeline
from clearloom.llm.tables import read_corpus_table
from clearloom.sources.workspace import materialize
from tests.llm.corpus import documents, make_near_duplicate


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    samples_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    pii_free_df = (
        samples_df.join(labels_df, "doc_id")
        .filter("n_chars > 3000 AND NOT text RLIKE '[0-9@]'")
        .orderBy("doc_id")
    )
    first_text, second_text = (
        row.text for row in pii_free_df.filter("quality = 1").head(2)
    )
    # The email address is synthetic.
    rows = [
        (1, first_text),
        (2, make_near_duplicate(first_text, 2, 0)),
        (3, f"{second_text} ann@example.com"),
    ]
    rows.append((4, pii_free_df.filter("quality = 0").first().text))
    docs_df = documents(
        spark, [*rows, rows[0], (5, first_text[:120]), (6, None), (7, "")]
    )
    docs_df = docs_df.withColumn("n_chars", docs_df.doc_id)

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        rows_by_stage[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)
    ids_by_stage = {
        name: [row.doc_id for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids_by_stage["quality_classifier"][:5] == [1, 1, 2, 3, 5]
    assert ids_by_stage["quality_rules"] == [1, 1, 2, 3]
    assert ids_by_stage["jaccard_join"] == [1, 3]
    redacted = first_text, f"{second_text} [EMAIL]"
    assert [(row.text, row.n_chars) for row in rows_by_stage["pii"]] == [
        (text, len(text)) for text in redacted
    ]
    assert set(ids_by_stage["packing"]) == {1, 3}


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
