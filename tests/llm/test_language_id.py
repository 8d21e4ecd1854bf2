import random

import numpy as np

from pipekit.llm.language_id import (DIMENSIONS, LanguageModel, languages_job, learn_languages, letters_of, predict_languages,
                                     profiles, run_vectors)
from pipekit.session import read_table
from tests.llm.support import ODD_TEXTS


def text_of(letters):
    return "".join(map(chr, letters))


def made_up_language(seed, endings, n):
    """Texts whose invented words end in one of a few endings."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abdegiklmnoprstu") for _ in range(draw.randint(1, 3))) + draw.choice(endings)
    return [" ".join(word() for _ in range(draw.randint(20, 80))) for _ in range(n)]


def test_letters_leave_one_space_between_words():
    cases = {None: "", "": "", " 12 \n!": "", "a": " a ", "Ab,  cD-9e\n": " ab cd e ", "...É日本": " é日本 "}
    assert {text: text_of(letters_of(text)) for text in cases} == cases


def test_profiles_are_sums_of_bound_letters():
    texts = ["The cat, the hat", None, "ça", "...", "ab " * 500, "".join(map(chr, range(0x4E00, 0x4E00 + 9000)))]
    for text, profile in zip(texts, profiles(texts)):
        letters = letters_of(text)
        runs = [letters[k:k + 3] for k in range(len(letters) - 2)]
        plain = sum((run_vectors(np.array([run]))[0] for run in runs), np.zeros(DIMENSIONS))
        assert (profile == plain).all()
    one, other = run_vectors(np.array([[116, 104, 101], [104, 101, 116]]))  # the same letters in another order
    assert set(one) == {-1, 1} and abs(one @ other) < 0.2 * DIMENSIONS


def test_languages_are_told_apart_whatever_the_other_columns_hold(spark):
    texts = [(text, lang) for lang, endings in (("xa", ["ing", "ed"]), ("xb", ["ung", "en"]), ("xc", ["mente", "os"]))
             for text in made_up_language(ord(lang[1]), endings, 40)]
    rows = [(k, text, lang if k % 4 else None, "clash", -1.0) for k, (text, lang) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, share double")
    model = learn_languages(docs, most=25)
    assert model.languages == ["xa", "xb", "xc"]
    found = predict_languages(docs, model).collect()
    assert [r.lang_pred for r in sorted(found)] == [lang for _, lang in texts]
    assert all(0 < r.score <= 1 for r in found)


def test_odd_texts_no_languages_and_no_rows(spark):
    docs = spark.createDataFrame([(k, t, "xx" if t else None) for k, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, lang string")
    model = learn_languages(docs)
    for r in predict_languages(docs, model).collect():
        letters = any(c.isalpha() for c in ODD_TEXTS[r.doc_id] or "")
        assert (r.lang_pred, r.score > 0) == (("xx", True) if letters else ("und", False))
    nothing = learn_languages(docs.where("false"))
    assert nothing.languages == [] and {r.lang_pred for r in predict_languages(docs, nothing).collect()} == {"und"}
    assert predict_languages(docs.where("false"), model).count() == 0


def test_ties_go_to_the_first_language():
    same = np.ones((2, DIMENSIONS)) / np.sqrt(DIMENSIONS)
    assert LanguageModel(["aa", "bb"], same).predict(["some text"])[0] == ["aa"]


def test_held_out_documents(spark, tables):
    langs = {r.doc_id: r.lang for r in read_table(spark, tables, "documents").select("doc_id", "lang").collect()}
    found = languages_job(spark, tables).collect()
    assert {r.doc_id for r in found} == set(langs) and len(found) == len(langs)
    judged = [r.lang_pred == langs[r.doc_id] for r in found if r.held_out and langs[r.doc_id]]
    assert len(judged) > 50 and np.mean(judged) > 0.97
