"""The pipeline over a table with nulls, repeated rows and repeated ids."""

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_every_document(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    columns = docs.columns
    odd = spark.createDataFrame([(None, None, None, None, None), (3, "", "en", None, 0), (3, "", "en", None, 0)], docs.schema)
    docs = docs.unionByName(odd)
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    assert counts[0] < 203 and counts[1] <= counts[0] and counts[2] == counts[1] and counts[4] >= counts[3] > 0
    assert docs.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0


def test_stages_accept_an_empty_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.count() == 0
