import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_drop_what_they_should(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts = docs.columns, docs.select("text").distinct().count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == columns, name
        if name == "exact dedup":
            assert docs.count() == before.select("text").distinct().count() <= texts
    encoded = corpus_pipeline.encode_texts(spark, docs, folder)
    assert encoded.filter("n_tokens > 0").count() > 0
    digests = lambda rows, column: sorted(tuple(r) for r in rows.selectExpr("doc_id", column).collect())
    assert digests(encoded, "text_sha256") == digests(docs, "sha2(coalesce(text, ''), 256)")


def test_odd_rows_pass_through_all_stages(spark, tmp_path):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0),
            (2, "Some text here. " * 20_000, "en", None, 7)]
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for rows in (rows, []):
        spark.createDataFrame(rows, kinds).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        corpus_pipeline.run(spark, str(tmp_path)).collect()
