import random

import pytest

import corpus_pipeline
from tillroll.llm.tables import stored
from tillroll.session import scratch_path


def test_each_stage_does_its_part(spark):
    rng = random.Random(6)
    words = {"en": "the of and that with from this which have they stone river".split(), "de": "der die und das mit von nicht auch eine wird stein fluss".split()}
    prose = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(k, prose(lang, 60), lang, "s", 0) for k, lang in enumerate(["en", "de"] * 60)]
    item = "Which stone lies in this river of the north? It is a grey one from them."
    rows += [(200, rows[0][1], "en", "s", 0), (200, rows[0][1], "en", "s", 0), (None, rows[1][1], "de", "s", 0)]  # copies
    rows += [(201, "123 456", "en", "s", 0), (202, None, None, None, None)]  # no language
    rows += [(203, f"{prose('en', 30)} {item} {prose('en', 30)}", "en", "s", 0)]
    rows += [(204, f"{prose('en', 40)} me@mail.example", None, "s", 0), (None, prose("en", 50), "en", "s", 0)]  # a made-up address
    tables = scratch_path(spark, "test-corpus")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = stored(docs.selectExpr("*", "1 as component"), "test")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "test")
        assert docs.columns == corpus_pipeline.COLUMNS
        kept.append({r["doc_id"]: r for r in docs.collect()})
        assert len(kept) == 1 or len(kept[-1]) == docs.count()
    assert [set(range(120)) <= set(k) for k in kept] == [True] * 4
    assert [sorted(set(k) - set(range(120)), key=str) for k in kept[1:]] == [[203, 204, None], [204, None], [204, None]]
    assert kept[3][204]["text"].endswith("[EMAIL]") and kept[3][204]["n_chars"] == len(kept[3][204]["text"]) and kept[3][204]["lang"] == "en"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == 122


@pytest.mark.parametrize("stage, search", [("near duplicates", "near_duplicates"), ("decontamination", "find_leaks")])
def test_files_may_be_split_anew_after_the_search(spark, monkeypatch, stage, search):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    item = " ".join(rng.choices(words, k=20)) + ". " + " ".join(rng.choices(words, k=6))
    rows = [(k, text, "en", "s", 0) for k, text in enumerate(texts)] + [(100 + k, f"{texts[k]} {item}" if search == "find_leaks" else texts[k], "en", "s", 0) for k in range(10)]
    tables = scratch_path(spark, "test-corpus")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(8), "test")
    find, split = getattr(corpus_pipeline, search), "spark.sql.files.minPartitionNum"

    def then_split_anew(*args, **named):
        found = stored(find(*args, **named), "test")
        spark.conf.set(split, 100)
        return found

    monkeypatch.setattr(corpus_pipeline, search, then_split_anew)
    spark.conf.set(split, 1)
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40))
    finally:
        spark.conf.unset(split)
        spark.conf.unset("spark.sql.files.openCostInBytes")
