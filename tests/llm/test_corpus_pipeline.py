import corpus_pipeline
from pipekit.llm.toxicity import toxicity_job
from pipekit.session import read_table


def test_every_stage_takes_what_the_one_before_kept(spark, tables):
    docs = read_table(spark, tables, "documents")
    kept = [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns, name
        docs = spark.createDataFrame(out.collect(), out.schema)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert kept[-1] <= kept[-2], name
    toxic = {r.doc_id for r in toxicity_job(spark, tables).where("predicted = 1").collect()}
    assert kept[1] == kept[0] - toxic
    assert len(kept[3]) < len(kept[2]) < len(kept[1])


def test_result_describes_all_mixed_documents(spark, tables):
    rows = corpus_pipeline.run(spark, tables).orderBy("start").collect()
    assert rows and rows[0].start == 0
    assert all(a.start + a.n_tokens == b.start and a.doc_id <= b.doc_id for a, b in zip(rows, rows[1:]))
