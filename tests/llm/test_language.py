from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from candor.llm import jobs, language
from candor.llm.language import LanguageModel
from tests.llm.corpus import documents, edge_case_rows, sample_rows

TRAINING_SAMPLES = [
    (
        1,
        "The weather is nice and the children are playing in the garden with their mother",
        "en",
    ),
    (
        2,
        "Das Wetter ist schön und die Kinder spielen mit ihrer Mutter in dem großen Garten",
        "de",
    ),
    (3, "Погода хорошая и дети играют в саду со своей мамой", "ru"),
    (4, "12345", "digits"),
    (5, "no label here", None),
    (6, None, "en"),
]


def reference_profile(text, dimensions):
    def encode_letter(letter, position):
        hash_bytes = np.frombuffer(
            hashlib.shake_128(letter.encode()).digest(dimensions // 8), np.uint8
        )
        return np.roll(1 - 2 * np.unpackbits(hash_bytes).astype(int), 8 * position)

    words = "".join(
        character.lower()[0] if character.isalpha() else " " for character in text
    ).split()
    letters = f" {' '.join(words)} "
    trigrams = zip(letters, letters[1:], letters[2:])
    return sum(
        (
            encode_letter(a, 0) * encode_letter(b, 1) * encode_letter(c, 2)
            for a, b, c in trigrams
        ),
        np.zeros(dimensions),
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, TRAINING_SAMPLES))


@pytest.mark.parametrize(
    "texts",
    [
        ["", "A", "Ab, 12 cd!!", "...", "İß 語言😀x", TRAINING_SAMPLES[0][1], " "],
        [""],
        ["?", "1"],
    ],
)
def test_profiles_match_reference_implementation(texts, monkeypatch):
    monkeypatch.setattr(language, "_TRIGRAMS_AT_ONCE", 16)
    assert np.array_equal(
        language.profiles(texts, 64).sums,
        [reference_profile(text, 64) for text in texts],
    )


def test_trigrams_are_counted_by_text_and_by_group():
    texts = ["", "A", "Ab, 12 ab!!", "..."]
    assert language.profiles(texts, 64).trigrams.tolist() == [0, 1, 5, 0]
    assert language.profiles(texts, 64).distinct.tolist() == [0, 1, 3, 0]
    assert language.profiles(texts, 64, np.array([0, 1, 1, 0])).trigrams.tolist() == [
        0,
        6,
    ]


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = LanguageModel.fit(
        documents(spark, TRAINING_SAMPLES[::-1]).repartition(5)
    )
    assert model.languages == repartitioned_model.languages == ["de", "en", "ru"]
    assert np.array_equal(model.prototypes, repartitioned_model.prototypes)
    assert np.array_equal(model.concentrations, repartitioned_model.concentrations)


def test_predicts_nearest_language_regardless_of_label(spark, model):
    rows = [
        (1, "THE MOTHER AND THE CHILD", "de"),
        (2, "die Kinder und das Spiel", None),
        (3, "дети в саду", "en"),
    ]
    predictions = model.identify(documents(spark, rows)).sort("doc_id").collect()
    assert [row.lang_pred for row in predictions] == ["en", "de", "ru"] and all(
        0.2 < row.score <= 1 for row in predictions
    )


def test_handles_edge_case_rows_ties_and_empty_tables(spark, model):
    predictions = model.identify(documents(spark, edge_case_rows())).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(9001, 0), (9002, 0), (9003, 0)}
    tied_docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert {
        row.lang_pred
        for row in LanguageModel.fit(tied_docs).identify(tied_docs).collect()
    } == {"a"}
    empty_model = LanguageModel.fit(documents(spark, []))
    assert [
        tuple(row)
        for row in empty_model.identify(documents(spark, [(1, "words")])).collect()
    ] == [(1, "und", 0, 0)]
    assert [
        row.doc_id
        for row in empty_model.keep_known(
            documents(spark, [(1, "words"), (2, "42")])
        ).collect()
    ] == [1]
    assert model.identify(documents(spark, [])).count() == 0


def test_drops_unknown_and_excluded_languages(spark, model):
    docs = documents(
        spark,
        [
            *TRAINING_SAMPLES[:4],
            (6, None),
            (7, "天気が良くて子供たちは庭で遊んでいます"),
            (None, "the garden"),
        ],
    )
    assert (
        model.keep_known(docs).collect()
        == docs.filter("doc_id <= 3 OR doc_id IS NULL").collect()
    )
    assert [row.doc_id for row in model.keep_known(docs, ["de"]).collect()] == [2]


@pytest.mark.parametrize("unlearned", ["de", "es"])
def test_drops_unseen_language_in_same_script_and_keeps_known_languages(
    spark, sample_dir, unlearned
):
    rows = [
        (row["doc_id"], row["text"], row["lang"]) for row in sample_rows(sample_dir)
    ]
    training_rows = [row for row in rows if row[2] != unlearned]
    longest_text = max((text for _, text, _ in training_rows), key=len)
    repetitive_row = (-1, longest_text[:60] * 500)
    multilingual_row = (-2, " ".join(text for _, text, _ in training_rows[:200]))
    model = LanguageModel.fit(documents(spark, training_rows))
    retained_ids = {
        row.doc_id
        for row in model.keep_known(
            documents(spark, [*rows, repetitive_row, multilingual_row])
        ).collect()
    }
    assert {-1, -2} <= retained_ids and np.mean(
        [doc_id in retained_ids for doc_id, _, _ in training_rows]
    ) >= 0.995
    assert (
        np.mean(
            [
                doc_id in retained_ids
                for doc_id, text, lang in rows
                if lang == unlearned and len(text) > 500
            ]
        )
        <= 0.1
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows(sample_dir)}
    predictions = jobs.identify_languages(spark, sample_dir).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
