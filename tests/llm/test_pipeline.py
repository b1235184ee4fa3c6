import corpus_pipeline


def test_texts_that_stay_are_not_shuffled(spark):
    # made-up texts: the last one repeats the first but for its end
    words = [[f"w{i}x{j}" for j in range(100)] for i in range(20)]
    texts = [(i, " ".join(w), "made up") for i, w in enumerate([*words, [*words[0][:-1], "end"]])]
    docs = spark.createDataFrame([*texts, (30, None, None)], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    plan = kept._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "LeftAnti" not in plan.children().apply(0).toString()
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 30]
