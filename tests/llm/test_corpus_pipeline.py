"""Each stage of the pipeline acts on what the one before it kept."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(4)
    words = ["".join(draw.choices("aeiourstln", k=7)) for _ in range(600)]
    rows = []
    for i in range(400):
        text = draw.choices(words, k=draw.randint(40, 120))
        if i % 4 == 0:
            text[5] = "grumbol"  # made-up insult for the test
        rows.append((i, " ".join(text), "en", draw.choice(["a", "b", None]), 1))
    clean = [r for r in rows if r[0] % 4]
    rows += [(1000 + r[0], r[1].replace(" ", "  ", 3), "en", "a", 1) for r in clean[:50]]
    rows += [(2000 + r[0], r[1] + " " + words[0], "en", "a", 1) for r in clean[:50]]
    rows += [(5000, None, None, None, None), (5001, "", None, "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i % 4 == 0)) for i in range(0, 400)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = corpus_pipeline.saved(out, "stage")
        kept.append([r.doc_id for r in docs.collect()])
    everything, once = {r[0] for r in rows}, {r[0] for r in clean}
    assert set(kept[0]) == everything - {i for i in range(0, 400, 4)}
    assert sorted(kept[1]) == sorted(once | {2000 + r[0] for r in clean[:50]} | {5000})
    assert sorted(kept[2]) == sorted(once | {5000})
    assert set(kept[3]) <= set(kept[2]) and len(kept[3]) != len(kept[2])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept[3])


def test_empty_corpus(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
