import itertools

import numpy as np
import pytest

from rowcheck.llm import language

ENGLISH = "the house and the garden were with this that which there would have been thought through while other people"
GERMAN = "das haus und der garten waren nicht schon durch welche schule zwischen einer straße gedacht werden könnte auch"
GREEK = "το σπίτι και ο κήπος ήταν εκεί με αυτό που θα είχαν σκεφτεί"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ENGLISH * 3, "en"), (GERMAN * 3, "de"), (GREEK, "el"), (None, "fr"), ("text", None)]
    return language.learn(spark.createDataFrame(rows, "text string, lang string"))


def test_decoding_equals_trying_all_paths():
    scores = np.random.default_rng(1).normal(0, 2, (11, 3)).astype(np.float32)
    found = language.decode(scores, np.array([5, 0, 6]), 1.5)
    for low, high in ((0, 5), (5, 11)):
        own = scores[low:high]
        value = lambda p: sum(own[k, c] for k, c in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(itertools.product(range(3), repeat=high - low), key=value)
        assert abs(value(best) - value(found[low:high])) < 1e-4


@pytest.mark.parametrize("stretch", [1, 4, 7])
def test_long_texts_in_stretches_have_the_same_best_path(monkeypatch, stretch):
    monkeypatch.setattr(language, "STRETCH_WORDS", stretch)
    monkeypatch.setattr(language, "LONG_WORDS", 7)
    per_text = np.array([3, 0, 28, 1, 61, 7, 8])
    for seed in range(30):
        scores = np.random.default_rng(seed).normal(0, 2, (per_text.sum(), 4)).astype(np.float32)
        assert (language.best_paths(scores, per_text, 2.5) == language.decode(scores, per_text, 2.5)).all()


def test_mixed_text_is_cut_into_spans(model):
    text = f"{ENGLISH}. {GERMAN} {GERMAN}: {GREEK}"
    (main, share, langs, starts, _), = language.identify([text], model)
    assert (main, langs) == ("de", ["en", "de", "el"])
    assert starts == [0, text.index(GERMAN), text.index(GREEK)] and 0.3 < share < 0.7


def test_texts_without_a_letter_are_undetermined(spark, model, texts):
    rows = [(k, t, "x") for k, t in enumerate([*texts, "12 !? 34"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string")
    found = {r.doc_id: r.l for r in docs.select("doc_id", language.languages(docs, model).alias("l")).collect()}
    for k, (_, text, _) in enumerate(rows):
        letters = any(c.isalpha() for c in text or "")
        assert (found[k].lang in model.languages) == letters and (found[k].score > 0) == letters
    kept = language.in_known_language(docs, model)
    assert kept.columns == docs.columns and kept.count() < docs.count()


def test_only_texts_in_learned_languages_stay(spark, data_root):
    clean = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = language.learn(clean.filter(~language.held_out(clean["doc_id"])))
    assert model.languages == ["de", "en", "es", "fr"]
    russian = "Каждое утро я пью кофе, а потом еду на работу на велосипеде вместе с друзьями."
    finnish = "Talvella lunta sataa paljon ja lapset leikkivät ulkona koko päivän, vaikka pakkanen on kova."
    foreign = [(-1, russian, None), (-2, finnish, None), (-3, finnish * 20, None), (-4, russian + " Hello", None)]
    docs = clean.union(spark.createDataFrame(foreign, clean.schema))
    kept = {r.doc_id for r in language.in_known_language(docs, model).select("doc_id").collect()}
    assert kept == {r.doc_id for r in clean.filter("text RLIKE '[A-Za-z]'").select("doc_id").collect()}


def test_nothing_learned_means_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    empty = language.learn(docs)
    assert docs.select(language.languages(docs, empty).alias("l")).first().l.lang == language.UNKNOWN


def test_held_out_documents_are_identified(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.filter("held_out").selectExpr("avg(CAST(lang = lang_pred AS INT))").first()[0]
    assert right > 0.97


def test_every_document_with_a_letter_gets_a_learned_language(spark, tmp_path):
    foreign = ["Каждое утро я пью кофе", "日本語", "Ｆｕｌｌ ｗｉｄｔｈ", "é", None, "", "12 !? 34"]
    rows = [(k, ENGLISH, "en") for k in range(30)] + [(100 + k, text, None) for k, text in enumerate(foreign)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in language.document_languages(spark, str(tmp_path)).collect()}
    assert [found[100 + k][0] for k in range(len(foreign))] == ["en"] * 4 + ["und"] * 3
    assert found[0] == ("en", True) and found[100] == ("en", False)
