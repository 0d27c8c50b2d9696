import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tallyhouse.llm.queries import language_predictions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    load_sample_documents,
)

# Synthetic languages labelled with real language codes. Languages in a family share all but two syllables.
NORTHERN = ("sk", "ber", "gen", "hol", "vik", "ted", "ar", "en")
SOUTHERN = ("la", "mo", "ci", "ra", "to", "de", "qui")
LANGUAGES = {
    "da": (*NORTHERN, "øj", "ld"),
    "nb": (*NORTHERN, "øy", "kk"),
    "sv": (*NORTHERN, "ö", "ck"),
    "es": (*SOUTHERN, "ción", "ll"),
    "pt": (*SOUTHERN, "ção", "lh"),
    "x-unlisted": ("жу", "ры", "ко", "ва"),
}


def corpus(docs_per_language: int, n_words: int, seed: str) -> list[tuple]:
    pairs = [(lang, i) for lang in LANGUAGES for i in range(docs_per_language)]
    return [
        (doc_id, generate_text((seed, lang, i), n_words, LANGUAGES[lang]), lang)
        for doc_id, (lang, i) in enumerate(pairs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "da"), (-1, "123", "zz"), (-2, "unlabelled", None)]
    return train_language_model(
        documents(spark, corpus(60, 60, "train") * 2 + invalid_rows), per_language=40
    )


def test_groups_by_family_and_distinguishes_related_languages(spark, model):
    assert model.families.rivals == [("da", "nb", "sv"), ("es", "pt"), ("x-unlisted",)]
    assert [
        len(classifier.weights) for classifier in (model.families, *model.languages)
    ] == [3, 3, 1, 0]
    predictions = records(
        identify_languages(documents(spark, corpus(30, 25, "unseen")), model)
    )
    assert sum(row["lang_pred"] == row["lang"] for row in predictions) >= 0.98 * len(
        predictions
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = (
        generate_text(1, 300, LANGUAGES["es"])
        + " "
        + generate_text(2, 60_000, LANGUAGES["sv"])
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "12 + 34 = 46 €"),
        *[(99, long_text, "es")] * 2,
    ]
    predictions = records(identify_languages(documents(spark, rows), model))
    assert len(predictions) == len(rows) and all(
        row["key"] == row["a.b"] == "extra" for row in predictions
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["lang_pred"] in LANGUAGES and 0 < row["score"] <= 1)
            if has_letter
            else row["lang_pred"] == "und"
        )
    assert [row["lang_pred"] for row in predictions if row["doc_id"] == 99] == [
        "sv",
        "sv",
    ]


def test_filter_drops_unknown_languages_and_preserves_other_rows(spark, model):
    known_lang_df = documents(spark, corpus(2, 40, "kept"))
    docs_df = known_lang_df.union(
        documents(spark, [(-1, None), (-2, "42"), (-3, "这是一种没有学过的语言")])
    )
    assert records(filter_by_language_score(docs_df, model).sort("doc_id")) == records(
        known_lang_df.sort("doc_id")
    )


def test_handles_empty_and_single_language_corpora(spark):
    empty_df = documents(spark, [])
    single_lang_df = documents(spark, [(1, "some words", "en")])
    assert train_language_model(empty_df).predict("some words") == ("und", 0.0)
    assert train_language_model(single_lang_df).predict("other words") == ("en", 1.0)
    assert (
        records(identify_languages(empty_df, train_language_model(single_lang_df)))
        == []
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = load_sample_documents(sample_dir)
    predictions = records(language_predictions(spark, sample_dir).sort("doc_id"))
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert [row["doc_id"] for row in predictions] == sorted(docs)
    assert {row["doc_id"] for row in predictions if row["held_out"]} == held_out_ids
    n_correct = sum(
        row["held_out"] and row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in predictions
    )
    assert n_correct >= 0.99 * len(held_out_ids)

    relabelled = [
        {**doc, "lang": "xx"} if doc_id in held_out_ids else doc
        for doc_id, doc in docs.items()
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert (
        records(language_predictions(spark, str(tmp_path)).sort("doc_id"))
        == predictions
    )
