"""The corpus pipeline, stage by stage."""

from corpus_pipeline import STAGES, run


def test_every_stage_keeps_the_columns_and_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.dtypes == docs.dtypes, name
        assert kept.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
        if name == "personal data":
            assert not kept.where("text rlike '[a-z]@[a-z]' or n_chars <> length(text)").count()
            assert kept.where("text like '%[EMAIL]%' or text like '%[IP]%' or text like '%[SECRET]%' or text like '%[PHONE]%'").count()
        counts.append(kept.count())
        docs = kept
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0.5 * counts[0]
    packed = run(spark, folder)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_an_empty_corpus_passes_through(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
