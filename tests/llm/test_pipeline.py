"""The whole corpus pipeline, with columns named like those that its stages compute."""

from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.tables import write_and_read

EXTRA = ["n_words", "class_counts", "distance", "score", "passages", "component_id", "node"]


def test_stages_keep_documents_and_their_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    given = docs.withColumns({name: F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")) for name in EXTRA})
    given = given.union(given.where("doc_id % 7 = 0"))
    known = {r.doc_id: r for r in given.collect()}
    kept, sizes = given, [given.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = write_and_read(stage(spark, kept, sf_small), name)
        assert kept.columns == given.columns
        rows = kept.collect()
        assert all(known[r.doc_id] == r for r in rows)
        sizes.append(len(rows))
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]
    assert len({r.doc_id for r in rows}) == len(rows)

    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf_small)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("n > 1024 OR n <> end").count() == 0
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in rows}
    assert corpus_pipeline.run(spark, sf_small).count() > 0
