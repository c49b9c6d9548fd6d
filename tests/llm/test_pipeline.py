"""The corpus pipeline on a small table: what stays, what goes, and the columns between."""

import corpus_pipeline
from plumline.llm.common import read_table


def test_stages_keep_columns_and_take_effect(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = read_table(spark, root, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
        docs = corpus_pipeline.stored(docs, "stage")
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > 0 and sizes[4] > 0
    tokens = corpus_pipeline.tokenise(spark, docs, root)
    assert tokens.where("n_tokens < 1").count() == 0 and tokens.count() == sizes[4]


def test_repeated_rows_nulls_and_empty_tables(spark):
    text = " ".join(f"the river{i} of and" for i in range(60))
    df = spark.createDataFrame([(1, text, "en", "a", 9), (1, text, "en", "a", 9),
                                (2, text, None, None, None), (None, None, None, None, None)],
                               "doc_id long, text string, lang string, source string, n_chars long")
    for docs in (df, df.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert {r.doc_id for r in docs.collect()} <= {1}
