from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_some_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", None, 0)], docs.schema)
    docs, ids = docs.union(odd), docs.select("doc_id")
    docs = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in ("score", "lines", "lines_removed", "domain", "others", "end")})
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.save(stage(spark, docs, sf0001))
        assert 0 < docs.count(), name
        if name != "token ids":
            assert docs.columns == before.columns, name
            assert docs.where("score <> concat('score', doc_id) or lines <> concat('lines', doc_id) or domain <> concat('domain', doc_id)").isEmpty(), name
            assert docs.join(before.select("doc_id"), "doc_id", "left_anti").where("doc_id is not null").isEmpty(), name
    assert docs.agg(F.min("n_tokens")).first()[0] >= 0 and docs.join(ids, "doc_id").count() > 0
