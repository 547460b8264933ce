"""The corpus pipeline: every stage works on what the one before kept."""

import corpus_pipeline


def test_stages_take_effect(spark, odd, scratch_dir):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(f"{scratch_dir}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            docs = spark.read.parquet(f"{scratch_dir}/{number}")
            assert docs.columns == columns
            counts.append(docs.count())
    good, exact, near, mixed = counts[1:]
    assert counts[0] > good > exact >= near > 0
    assert spark.read.parquet(f"{scratch_dir}/4").count() == mixed
