import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.inputs import PIECE_MODEL_FILE, resolve_tokenizer_path
from tallyhouse.llm.pieces import (
    PrefixTableEncoder,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from tallyhouse.llm.queries import piece_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    load_sample_documents,
    table,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def encoder(model):
    return PrefixTableEncoder(model)


@settings(max_examples=1000, deadline=None)
@given(
    text=st.text(" aeinst=-.\n", min_size=1, max_size=80)
    | st.text(min_size=1).filter(lambda t: "▁" not in t)
)
def test_encoding_matches_sentencepiece(library, encoder, text):
    assert encoder.encode(f" {text}") == library.encode(text)


def test_merge_ties_and_concatenated_pieces_match_sentencepiece(
    library, model, encoder
):
    rng, pieces = random.Random(0), list(model.ids)
    runs = [
        character * length + suffix
        for character in " -=*a"
        for length in range(1, 70)
        for suffix in ("", "a")
    ]
    for text in [*runs, *("".join(rng.choices(pieces, k=3)) for _ in range(5000))]:
        assert encoder.encode(f" {text}") == library.encode(text)


def test_prefix_table_stores_last_piece_of_each_prefix(library, model, encoder):
    word = "internationalisation"
    table_ids = [model.ids[piece] for piece in encoder.last_pieces(f" {word}")[2:]]
    assert table_ids == [
        library.encode(word[: length + 1])[-1] for length in range(len(word))
    ]


def test_edge_case_rows_round_trip(spark, library, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " "),
        *[(9, generate_text(0, 40_000).replace(" ", ""))] * 2,
        (10, generate_text(1, 40_000)),
    ]
    result = records(decode_pieces(encode_pieces(documents(spark, rows), model), model))
    assert len(result) == len(rows)
    for row in result:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == library.decode(row["ids"]) and row["key"] == "extra"
    assert (
        records(decode_pieces(encode_pieces(documents(spark, []), model), model)) == []
    )


def test_decoding_matches_sentencepiece(spark, library, model):
    rng = random.Random(1)
    id_pool = [
        0,
        1,
        2,
        model.ids[" "],
        model.ids["  "],
        *model.byte_ids[::16],
        *range(259, 32_000, 997),
    ]
    id_lists = [rng.choices(id_pool, k=rng.randint(1, 6)) for _ in range(3000)]
    edge_cases = [None, [], [None, -1, 10**6]]
    ids_df = table(spark, enumerate(id_lists + edge_cases), "n int, ids array<int>")
    decoded = [
        row["decoded"] for row in records(decode_pieces(ids_df, model).sort("n"))
    ]
    assert decoded == [*map(library.decode, id_lists), "", "", ""]


def test_sample_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text)
        parts = (",".join(map(str, ids)), library.decode(ids))
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    expected = [
        (doc_id, *compute_digests(doc["text"]))
        for doc_id, doc in load_sample_documents(sample_dir).items()
    ]
    assert sorted(map(tuple, piece_round_trip(spark, sample_dir).collect())) == sorted(
        expected
    )
