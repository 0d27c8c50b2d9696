import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.inputs import BYTE_BPE_FILE, resolve_tokenizer_path
from tallyhouse.llm.packing import (
    MAX_QUEUES,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from tallyhouse.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    load_sample_documents,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def pack(docs_df, **options) -> list[dict]:
    return records(
        pack_documents(docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), **options)
    )


def assert_contiguous(pieces: list[dict], sequence_tokens: int) -> None:
    """Assert that the pieces have no gaps or overlaps, so only the last sequence can be short."""
    global_offset = 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            global_offset, sequence_tokens
        )
        assert 0 < piece["length"] <= sequence_tokens - piece["offset"]
        global_offset += piece["length"]


def get_sequence_mixtures(pieces: list[dict]) -> list[Counter]:
    by_sequence = defaultdict(Counter)
    for piece in pieces:
        by_sequence[piece["sequence_id"]][piece["source"]] += piece["length"]
    return [by_sequence[sequence_id] for sequence_id in sorted(by_sequence)]


def reference_deficit_round_robin(
    lengths: list[int], weights: list[int], sequence_tokens: int
) -> list[tuple[int, int]]:
    """Simulate deficit round-robin sequentially and return each token's (queue, position) in send order."""
    sent = [0] * len(lengths)
    deficits = [Fraction(1, 2)] * len(lengths)
    order = []
    while active_queues := [
        queue for queue, length in enumerate(lengths) if sent[queue] < length
    ]:
        for queue in active_queues:
            deficits[queue] += Fraction(
                sequence_tokens * weights[queue],
                sum(weights[other] for other in active_queues),
            )
            while deficits[queue] >= 1 and sent[queue] < lengths[queue]:
                order.append((queue, sent[queue]))
                sent[queue] += 1
                deficits[queue] -= 1
    return order


@pytest.mark.parametrize("sequence_tokens", [1, 5, 27])
def test_closed_form_schedule_matches_sequential_reference(sequence_tokens):
    """The weights of the active queues always sum to a power of two, so no quantum is rounded."""
    lengths = [100, 150, 0, 400, 300]
    weights = [8, 4, 5, 3, 1]
    schedule = DeficitRoundRobin(lengths, weights, sequence_tokens)
    queue, position = np.array(
        reference_deficit_round_robin(lengths, weights, sequence_tokens)
    ).T
    turn_start, _, sent_before = schedule.turn(
        queue, schedule.round_of(queue, position)
    )
    assert (sent_before + position - turn_start).tolist() == list(range(sum(lengths)))


def test_packed_sample_preserves_all_tokens_and_source_mixture(
    spark, sample_dir, encode
):
    docs = load_sample_documents(sample_dir)
    pieces = records(packed_pieces(spark, sample_dir))
    ids_by_doc = {doc_id: encode(doc["text"]) for doc_id, doc in docs.items()}
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start : start + piece["length"]], "<u4").tobytes()
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert_contiguous(pieces, 1024)
    corpus_counts = sum(get_sequence_mixtures(pieces), Counter())
    for mix in get_sequence_mixtures(pieces)[:-2]:
        assert all(
            abs(mix[source] - 1024 * n / corpus_counts.total()) < 8
            for source, n in corpus_counts.items()
        )


def test_mixture_follows_target_weights_until_source_is_exhausted(spark):
    rows = [
        (i, generate_text(i, 80), "en", ("web", "web", "web", "books", "code")[i % 5])
        for i in range(60)
    ]
    mixtures = get_sequence_mixtures(
        pack(
            documents(spark, rows),
            weights={"books": 5, "web": 3, "code": 2},
            sequence_tokens=100,
        )
    )
    with_books = [mix for mix in mixtures if mix["books"]][:-1]
    with_code_no_books = [mix for mix in mixtures if mix["code"] and not mix["books"]][
        1:-1
    ]
    assert len(with_books) > 20 and all(
        abs(mix["books"] - 50) <= 2 >= abs(mix["code"] - 20) for mix in with_books
    )
    assert len(with_code_no_books) > 20 and all(
        abs(mix["code"] - 40) <= 2 for mix in with_code_no_books
    )
    assert mixtures[-2] == {"web": 100}


@pytest.mark.parametrize("weights", [None, {"host 0": 1000, None: 0.001}])
def test_packs_edge_case_rows_and_more_sources_than_queues(spark, encode, weights):
    rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + i, generate_text(i, 5), "en", f"host {i}")
        for i in range(MAX_QUEUES + 10)
    ]
    rows += [
        (50, generate_text("long", 30_000), "en", "host 0"),
        (None, "no id", "en", "host 1"),
        *[(51, "twice", "", "")] * 2,
    ]
    pieces = pack(documents(spark, rows), weights=weights, sequence_tokens=64)
    assert_contiguous(pieces, 64)
    packed_tokens = Counter(
        (piece["doc_id"], *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text, *_ in rows
        for token in enumerate(encode(text))
    )


def test_sequences_are_padded_and_do_not_depend_on_partitioning(spark, encode):
    rows = [(i, generate_text(i, 30), "en", f"source {i % 3}") for i in range(20)]
    single_partition, multi_partition = (
        records(
            assemble_sequences(
                pack_documents(
                    docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), None, 128
                ),
                128,
                7,
            ).sort("ids")
        )
        for docs_df in (
            documents(spark, rows).coalesce(1),
            documents(spark, rows[::-1]).repartition(7),
        )
    )
    assert single_partition == multi_partition
    tokens = [token for _, text, *_ in rows for token in encode(text)]
    packed_tokens = np.frombuffer(
        b"".join(sequence["ids"] for sequence in single_partition), "<u4"
    )
    assert Counter(packed_tokens.tolist()) == Counter(
        tokens + [7] * (-len(tokens) % 128)
    )


def test_token_ids_are_neither_shuffled_nor_sorted(spark, capsys):
    docs_df = documents(
        spark, [(i, generate_text(i, 30), "en", f"source {i % 3}") for i in range(20)]
    )
    pack_documents(docs_df, resolve_tokenizer_path(BYTE_BPE_FILE)).explain("formatted")
    plan = capsys.readouterr().out
    operator_inputs = re.findall(r"\(\d+\) (?:Exchange|Sort)\nInput (.*)", plan)
    assert (
        operator_inputs
        and not any("ids#" in columns for columns in operator_inputs)
        and "Broadcast" not in plan
    )


def test_rows_with_same_id_and_source_are_ordered_by_tokens(spark, encode):
    rows = [
        (
            (None, 7, 8, 100 + i)[i % 4],
            generate_text(i, 1 + i),
            "en",
            ("a", "b", None)[i % 3],
        )
        for i in range(40)
    ]
    rows += [*rows[:6], (7, None, "en", "a"), (7, "", "en", "a")]
    docs_df = documents(spark, rows)
    doc_id_hashes = dict(
        docs_df.select("doc_id", F.xxhash64("doc_id", F.lit(0))).collect()
    )

    def sort_key(row: tuple) -> tuple:
        doc_id, text, _, source = row
        return (
            doc_id_hashes[doc_id],
            source or "",
            np.array(encode(text), "<u2").tobytes(),
        )

    pieces = pack(docs_df, weights={None: 1}, sequence_tokens=64)
    packed_tokens = [
        (piece["doc_id"], piece["source"], token)
        for piece in sorted(
            pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
        )
        for token in np.frombuffer(piece["ids"], "<u4").tolist()
    ]
    assert_contiguous(pieces, 64)
    assert packed_tokens == [
        (row[0], row[3], token)
        for row in sorted(rows, key=sort_key)
        for token in encode(row[1])
    ]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert pack(documents(spark, [])) == []
    with pytest.raises(ValueError, match="positive"):
        pack(documents(spark, []), weights={"web": 0})
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
