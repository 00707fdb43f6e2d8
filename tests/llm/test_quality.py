"""The line model against all labellings, and on made-up texts with good and bad passages."""
import itertools
import random

import numpy as np
import pytest

from rulegrove.llm import language, quality

WORDS = "river stone window garden silver morning letter market bridge winter orange candle".split()


def good_line(rng):
    return " ".join(rng.choices(WORDS, k=rng.randint(8, 20))).capitalize() + "."


def bad_line(rng):
    return " | ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=rng.randint(4, 12))) + " ##"


def text(rng, *parts):
    return "\n".join(line(rng) for line, n in parts for _ in range(n))


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(3)
    # Bad texts start with a good title line; some texts are longer than one training chain.
    rows = [(i, text(rng, (good_line, rng.choice([3, 9, 70]))), 1) for i in range(60)] + \
           [(100 + i, text(rng, (good_line, 1), (bad_line, rng.choice([3, 9, 70]))), 0) for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return quality.fit_line_field(frame.select("doc_id", "text"), frame.select("doc_id", "quality"))


@pytest.mark.parametrize("n_good, n_bad", [(3, 3), (6, 6), (8, 2), (1, 5)])
def test_each_passage_gets_its_own_label(field, n_good, n_bad):
    rng = random.Random(n_good)
    for order in (1, -1):
        parts = [(good_line, n_good), (bad_line, n_bad)][::order]
        expected = [line is good_line for line, n in parts for _ in range(n)]
        for _ in range(10):
            assert field.content_lines(quality.measure(text(rng, *parts))[1]) == expected


def test_the_path_is_the_best_of_all_labellings():
    rng = np.random.default_rng(2)
    for n in range(1, 9):
        model = quality.LineField(rng.normal(0, 1, (quality.N_FEATURES, 2)), rng.normal(0, 1, (2, 2)))
        lines = rng.random((n, quality.N_FEATURES))
        emit = lines @ model.emission

        def score(path):
            return sum(emit[i, s] for i, s in enumerate(path)) + sum(model.transition[a, b] for a, b in zip(path, path[1:]))

        assert tuple(model.content_lines(lines.tolist())) == max(itertools.product((0, 1), repeat=n), key=score)


def test_odd_rows_are_each_judged(spark, field):
    rows = spark.createDataFrame([(1, None, 1), (2, "", 2), (2, "", 2)], "doc_id long, text string, kept int")
    assert sorted((r.doc_id, r.kept) for r in quality.judge(rows, field).collect()) == [(1, False), (2, False), (2, False)]
    assert quality.judge(rows.limit(0), field).count() == 0


def test_only_letters_count_as_text():
    assert [language.has_letter(t) for t in ("½ ② ² 12_", "", "½é", "梦", "ª")] == [False, False, True, True, True]


def test_a_rare_language_is_learnt(spark):
    kinds = {"aa": "ka to mi re sona tuli ", "bb": "the strength of wharves "}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(kinds[k].split(), k=40)), k)
            for i, k in enumerate(["aa"] * 600 + ["bb"] * 12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language.fit_language_net(frame, training_docs=20)
    assert net.languages == ["aa", "bb"]
    assert all(r.lang == r.lang_pred for r in frame.join(language.identify(frame, net), "doc_id").collect())
    assert language.fit_language_net(frame.limit(0)) is None
