import os

import pytest

import corpus_pipeline
from tillroll.llm.language import UNKNOWN, document_languages, held_out, train, train_on, with_language
from tillroll.session import scratch_path

WORDS = {"en": "the of and that with from this which have they", "de": "der die und das mit von nicht auch eine wird", "fr": "le la les des une dans pour que qui avec"}


@pytest.fixture(scope="module")
def model():
    import random

    rng = random.Random(3)
    rows = [(lang, " ".join(rng.choices(words.split(), k=12))) for lang, words in WORDS.items() for _ in range(60)]
    rng.shuffle(rows)
    return train([t for _, t in rows], [lang for lang, _ in rows])


def test_unseen_sentences(model):
    assert model.predict("They have this which the of and")[0] == "en"
    assert model.predict("DIE und der nicht das")[0] == "de"
    assert model.predict("dans les avec des")[0] == "fr"


@pytest.mark.parametrize("text", [None, "", " ", "123 !? 😀"])
def test_texts_without_letters(model, text):
    assert model.predict(text) == (UNKNOWN, 0.0)


def test_unknown_writing_is_rejected(model):
    name, score = model.predict("Съешь же ещё этих мягких французских булок")
    assert name in WORDS and score < model.threshold


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "the and of " * 200_000, "y")], "doc_id long, text string, lang_score string")
    got = sorted((r["doc_id"], r["lang_pred"], r["lang_accepted"]) for r in with_language(docs, model).collect())
    assert got == [(1, UNKNOWN, False), (1, UNKNOWN, False), (2, "en", True)]
    assert with_language(docs.limit(0), model).count() == 0
    with pytest.raises(ValueError):
        train_on(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))


def test_an_empty_table_gives_no_rows(spark):
    tables = scratch_path(spark, "test-no-documents")
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    none.write.parquet(f"{tables}/documents.parquet")
    assert document_languages(spark, tables).collect() == []
    assert corpus_pipeline.identify_languages(spark, none, tables).collect() == []


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").where(held_out()).select("doc_id", "lang")
    found = document_languages(spark, tables).where("held_out").join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred)) a", "avg(int(accepted)) kept").first()
    assert found["a"] > 0.95 and found["kept"] > 0.98
