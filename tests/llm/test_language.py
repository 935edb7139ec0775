from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import make_df, values
from tillbook.llm.language import viterbi_decode, fit_languages, identify_languages
from tillbook.llm.queries import languages, read_table

LABELLED_SCHEMA = "text string, lang string"
# Syllables for three synthetic languages, one of them in Cyrillic.
SYLLABLES = {"aa": "ka lo mi nu pe", "bb": "sch ön tz eig ber", "cc": "да не ко ли ру"}


def said(language, n_words, seed=99):
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    sizes = {"aa": 300, "bb": 200, "cc": 100}
    rows = [
        (said(lang, size, seed), lang)
        for lang, size in sizes.items()
        for seed in range(5)
    ]
    rows += [(None, "dd"), ("123 ́", "ee"), ("zzz", None), rows[0]]
    return fit_languages(
        with_conflicting_columns(
            make_df(spark, LABELLED_SCHEMA, rows), "language", "count"
        )
    )


@pytest.mark.parametrize("words", [0, 1, 2, 50, 1024, 3000])
@pytest.mark.parametrize("penalty", [0, 4, 25])
def test_path_cost_matches_sequential_viterbi(words, penalty):
    costs = np.random.default_rng(words).integers(0, 10, (4, words))
    path_costs = np.zeros(4, int)
    for word_costs in costs.T:
        path_costs = word_costs + np.minimum(path_costs, path_costs.min() + penalty)
    labels = viterbi_decode(costs, penalty)
    switches = sum(previous != current for previous, current in pairwise(labels))
    assert (
        costs[labels, np.arange(words)].sum() + penalty * switches == path_costs.min()
    )


def test_spans_split_on_language_switches_but_not_on_single_foreign_word(spark, model):
    parts = [
        f"🙂 {said('aa', 9)} schöntz {said('aa', 9)}",
        said("bb", 40),
        "да",
        "λόγος",
    ]
    text = ", ".join(parts)
    prediction = identify_languages(documents(spark, [text]), model).first()
    assert [
        (text[span.start : span.end], span.lang) for span in prediction.spans
    ] == list(zip([parts[0][2:], *parts[1:]], ["aa", "bb", "cc", "und"]))
    assert prediction.lang_pred == "bb"
    letter_fraction = sum(map(str.isalpha, parts[1])) / sum(map(str.isalpha, text))
    assert prediction.score == pytest.approx(letter_fraction)


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    long_text = said("aa", 40_000) + " " + said("bb", 60_000)
    texts = [
        None,
        "",
        "12 + 3",
        "❤️",
        "λόγος",
        long_text,
        said("cc", 5).upper(),
        said("cc", 5).upper(),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "lang", "score", "spans")
    two_thirds = pytest.approx(0.66, abs=0.01)
    expected = [*[("und", 0)] * 4, ("aa", 0), ("bb", two_thirds), *[("cc", 1)] * 2]
    for df in (docs.coalesce(1), docs.repartition(8)):
        actual = collect_by_doc_id(identify_languages(df, model), "lang_pred", "score")
        assert actual == dict(enumerate(expected))


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_languages(make_df(spark, LABELLED_SCHEMA, []))
    assert values(
        identify_languages(documents(spark, ["word"]), empty_model), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(
            make_df(spark, LABELLED_SCHEMA, [("word", lang) for lang in "abc"]),
            max_languages=2,
        )


def test_held_out_accuracy_exceeds_threshold(spark, extract):
    joined_df = languages(spark, extract).join(
        read_table(spark, extract, "documents"), "doc_id"
    )
    assert (
        np.mean(
            values(joined_df.filter("held_out"), joined_df.lang == joined_df.lang_pred)
        )
        > 0.97
    )
