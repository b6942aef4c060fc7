from collections import Counter

import corpus_pipeline
from stationcast.llm.frames import stored
from tests.llm.corpora import documents, generate_words, text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_words(1, 25)
PASSAGE = generate_words(2, 60)
COPIED = generate_words(3, 200)
CLEAN_DOCS = {
    doc_id: "\n".join(
        [text(generate_words(doc_id, 30)), text(generate_words(1000 + doc_id, 30))]
    )
    for doc_id in range(100, 140)
}
DIRTY_DOCS = {
    1: None,
    2: "1234 5678",
    10: "",
    11: "Сегодня очень хорошая погода",
    3: text(COPIED),
    4: text(COPIED),
    5: text(COPIED[:100], ["changed"], COPIED[101:]),
    6: text(generate_words(4, 50), PASSAGE, generate_words(5, 50)),
    7: text(PASSAGE),
    8: text(generate_words(6, 50), ITEM[:10], ITEM[11:], generate_words(7, 50)),
    9: text(generate_words(8, 30_000)),
    None: text(generate_words(9, 20)),
}


def test_each_stage_removes_only_its_target_content(spark, folder):
    (folder / "benchmark.parquet").write(
        documents(spark, [(0, text(ITEM))], "item_id long, text string")
    )
    rows = [
        (doc_id, content, "xx", "web", len(content))
        for doc_id, content in CLEAN_DOCS.items()
    ]
    rows += [
        (doc_id, content, None, None, None)
        for doc_id, content in [*DIRTY_DOCS.items(), (3, DIRTY_DOCS[3])]
    ]
    docs_df = input_df = with_conflicting_columns(
        documents(spark, rows, DOCUMENT_SCHEMA)
    )
    expected = CLEAN_DOCS | DIRTY_DOCS
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{1, 2, 10, 11}, {4, 5}, {7}, {8}], strict=False
    ):
        docs_df = stored(stage(spark, docs_df, folder.path))
        expected = {
            doc_id: content
            for doc_id, content in expected.items()
            if doc_id not in removed_ids
        }
        if stage is corpus_pipeline.cut_repeated_passages:
            expected[6] = text(generate_words(4, 50), generate_words(5, 50))
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id: row.text for row in docs_df.collect()} == expected
    assert docs_df.count() == len(expected) and docs_df.filter(
        "doc_id = 6"
    ).first().n_chars == len(expected[6])

    sample_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, folder.path).collect()
    )
    assert {sample_counts[doc_id] for doc_id in CLEAN_DOCS} == {3} and sample_counts[
        9
    ] == 1


def test_null_and_empty_texts_pass_through_downstream_stages(spark, folder):
    (folder / "benchmark.parquet").write(
        documents(spark, [(0, text(ITEM))], "item_id long, text string")
    )
    rows = [
        (1, None, None, None, None),
        (2, "", None, None, 0),
        (3, "some words", "xx", None, 10),
    ]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs_df = stored(stage(spark, docs_df, folder.path))
    assert sorted(docs_df.collect()) == [(*row, 0) for row in rows]


def test_empty_corpus_runs_through_all_stages(spark, folder):
    (folder / "benchmark.parquet").write(
        documents(spark, [], "item_id long, text string")
    )
    docs_df = (folder / "documents.parquet").write(
        documents(spark, [], DOCUMENT_SCHEMA)
    )
    result_df = corpus_pipeline.run(spark, folder.path)
    assert result_df.columns == [*docs_df.columns, "epoch"] and result_df.count() == 0
