"""The stages from documents to shards, on invented rows without ids or with shared ones."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_judge_every_row_by_itself(spark, tmp_path):
    # invented texts: the made-up stem "grunz" marks toxic ones
    draw = random.Random(7)
    words = ["".join(draw.choices("aeioulmnst", k=5)) for _ in range(900)]

    def text() -> str:
        return " ".join(draw.choices(words, k=30))

    rows = [(i, text() + ("" if i % 4 else f" you grunz{draw.choice(words)}.")) for i in range(400)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    passage, copied, clean, nameless = text(), text(), text(), text()
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    odd = [(900, "so you grunzaa. " + text()), (900, clean), (901, copied), (901, copied), (None, nameless),
           (None, copied), (902, passage), (902, text()), (None, passage + " end")]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows + odd], "doc_id long, text string, source string")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        docs.repartition(3).write.parquet(str(tmp_path / str(number)))
        docs = stage(spark, spark.read.parquet(str(tmp_path / str(number))), str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source"]
        left = [(r["doc_id"], r["text"]) for r in docs.collect()]
        if name == "toxicity":
            assert sorted(left, key=str) == sorted([r for r in rows if r[0] % 4] + odd[1:], key=str)
        elif name == "near duplicates":
            assert len(left) == 300 + 5 and [t for _, t in left].count(copied) == 1
        elif name == "decontamination":
            assert sorted(t for _, t in left) == sorted([t for i, t in rows if i % 4] + [clean, copied, nameless, odd[7][1]])
        else:
            assert (None, nameless) in left and (900, clean) in left
