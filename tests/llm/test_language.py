import re
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm import queries
from stationcast.llm.language import (
    LanguageClassifier,
    TrainingConfig,
    build_codewords,
    fit_language_classifier,
    identify_language,
    filter_by_language,
    ngram_profiles,
)
from tests.llm.corpora import documents, with_conflicting_columns

# Syllables for each synthetic test language.
SYLLABLES = {
    "aa": "ka lo mi tu ne",
    "bb": "sch ung ei ka ver",
    "cc": "ció ña lo que ez",
    "dd": "ша ко ни ло ст",
}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def generate_sentence(language, num_words, rng):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def generate_corpus(seed, num_docs):
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), [20, 4, 2, 1], k=num_docs)
    return [
        (doc_id, generate_sentence(lang, rng.randint(2, 30), rng), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, "aa"), (1, "unlabelled", None), (2, "123", "never")]
    return fit_language_classifier(
        documents(spark, generate_corpus(0, 1500) + edge_case_rows, DOCUMENT_SCHEMA),
        TrainingConfig(sample_rows=400),
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 20])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    min_distance = min((a != b).sum() for a, b in combinations(codewords, 2))
    assert min_distance > codewords.shape[1] / 2 and min_distance >= 4
    corrupted_logits = 3.0 * codewords
    corrupted_logits[:, : (min_distance - 1) // 2] *= -1
    decoder = LanguageClassifier(
        (), codewords, np.ones(codewords.shape), *np.zeros((3, 0))
    )
    assert decoder.decode(corrupted_logits).argmax(axis=1).tolist() == list(
        range(languages)
    )
    tied_scores = decoder.decode(3.0 * (codewords[:1] + codewords[1:2]))[0]
    assert tied_scores[0] == pytest.approx(tied_scores[1]) and tied_scores.argmax() < 2


def test_ngram_profile_ignores_case_non_letters_and_other_rows():
    profile = ngram_profiles(pa.array(["año kalo"]), 10)[0]
    batch_profiles = ngram_profiles(
        pa.array(["other", "  AÑO,42 ### kalo!", None, "año kalo", "z"]), 10
    )
    assert np.array_equal(profile, batch_profiles[1]) and np.array_equal(
        profile, batch_profiles[3]
    )
    assert np.linalg.norm(profile) == pytest.approx(1) and not batch_profiles[2].any()


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    rows = identify_language(
        documents(spark, generate_corpus(1, 600), DOCUMENT_SCHEMA), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    for language in SYLLABLES:
        assert (
            np.mean(
                [
                    row.lang_pred == language and not row.ambiguous
                    for row in rows
                    if row.lang == language
                ]
            )
            > 0.97
        )


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    rng = Random(2)
    mostly_bb = (
        f"{generate_sentence('aa', 3000, rng)} {generate_sentence('bb', 150_000, rng)}"
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 € 😀"),
        (3, mostly_bb),
        (None, "шако нило"),
        (None, "шако нило"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    predictions = identify_language(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "dd",
        "dd",
        "und",
        "und",
        "und",
        "bb",
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") == row.ambiguous and row.score <= 1
        for row in predictions
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 3
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ("bb",)).collect()
    ] == [3]


def test_filters_out_texts_in_unseen_scripts(spark, model):
    unseen_script_texts = [
        "Καλημέρα σε όλους τους φίλους",
        "今天的天气非常好 ok",
        "صباح الخير يا أصدقاء",
        "आज मौसम अच्छा है",
    ]
    docs_df = documents(
        spark,
        enumerate(
            [
                *unseen_script_texts,
                "kalo mitu nelo λ kami 😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀",
            ]
        ),
    )
    assert {
        row.lang_pred for row in identify_language(docs_df, model).collect()
    } <= set(SYLLABLES)
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [4]


def test_breaks_language_ties_alphabetically(spark, model):
    uniform_model = replace(
        model,
        weights=0 * model.weights,
        bias=0 * model.bias,
        reliability=np.eye(1, 7).repeat(4, 0),
    )
    assert identify_language(documents(spark, [(1, "шако")]), uniform_model).first()[
        2:
    ] == ("aa", 0.25, True)


def test_query_matches_reference_ngram_classifier(spark, data_dir):
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    classifier = fit_language_classifier(docs_df.filter(~queries.is_held_out()))
    for row in (
        queries.language_id(spark, data_dir)
        .join(docs_df.filter("length(text) < 3000"), "doc_id")
        .collect()
    ):
        normalized = f" {' '.join(re.findall(r'[^\W\d_]+', row.text.lower()))}".encode()
        counts = np.zeros(4096)
        for size in (2, 3, 4):
            for start in range(len(normalized)):
                ngram = int.from_bytes(
                    normalized[start : start + size].ljust(size), "little"
                )
                counts[(ngram + size) * 0x9E3779B1 % 2**32 >> 20] += 1
        logits = np.sqrt(counts / counts.sum()) @ classifier.weights + classifier.bias
        likelihoods = np.exp(
            -2
            * np.average(
                np.logaddexp(0, -classifier.code * logits),
                axis=1,
                weights=classifier.reliability,
            )
        )
        assert row.lang_pred == classifier.languages[likelihoods.argmax()]
        assert row.score == pytest.approx(
            likelihoods.max() / likelihoods.sum(), rel=1e-4
        )


def test_handles_single_language_and_empty_training_sets(spark):
    docs_df = documents(spark, [(1, "kalo", "aa")], DOCUMENT_SCHEMA)
    empty_df = documents(spark, [], DOCUMENT_SCHEMA)
    assert identify_language(docs_df, fit_language_classifier(docs_df)).first()[3:] == (
        "aa",
        1,
        False,
    )
    assert identify_language(docs_df, fit_language_classifier(empty_df)).first()[
        3:
    ] == ("und", 0, True)
    assert filter_by_language(empty_df, fit_language_classifier(empty_df)).count() == 0
