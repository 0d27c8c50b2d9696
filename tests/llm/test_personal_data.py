"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import span_tagger
from tallyhouse.llm.personal_data import (
    SPANS_TYPE,
    find_personal_data,
    generate_labelled_examples,
    redact_personal_data,
    train_tagger,
)
from tallyhouse.llm.personal_patterns import RULES, pattern_spans
from tallyhouse.llm.queries import personal_data_report
from tallyhouse.llm.span_tagger import CORE_CHARS, Weights, best_paths, may_hold_span
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    load_sample_documents,
    table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            digit * 2 - 9 * (digit > 4) if i % 2 else digit
            for i, digit in enumerate(digits[::-1])
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(i, generate_text(i, 60).capitalize() + ".") for i in range(200)]
    return train_tagger(
        generate_labelled_examples(
            documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS), (None, "no id")])
        )
    )


FRAGMENTS = (
    "a",
    "é",
    "@",
    ".",
    "+",
    "-",
    " ",
    "(",
    "0",
    "1",
    "255",
    "256",
    "4111",
    "1111",
    "555 01",
    "b.c",
    "1.2.",
)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from((*FRAGMENTS, "4111111111111111", "1234567890")), max_size=16
    ).map("".join)
)
def test_linear_time_patterns_match_reference_patterns(text):
    assert pattern_spans(text) == reference_spans(text)


def test_long_runs_without_a_match_take_linear_time():
    assert pattern_spans("a" * 500_000 + "@ " + "7" * 500_000 + ".1.2.3") == []


@pytest.mark.parametrize(
    ("kind", "value"), [("email", "ana.9@mail.example.com"), ("ip", "192.0.2.7")]
)
def test_patterns_consume_surrounding_text_in_few_matches(kind, value):
    (rule,) = (rule for rule in RULES if rule.kind == kind)
    text = f"{generate_text(1, 500)} {value} {generate_text(2, 500)}"
    matches = [match[0] for match in re.finditer(rule.pattern, text)]
    assert "".join(matches) == text and value in matches and len(matches) <= 4


@pytest.mark.parametrize(
    "text",
    [
        "",
        "@",
        " @ @@a.b",
        "a@b.c_d@e.f",
        "x\ny a@b@c.d é@e.f",
        "1.2.3.4.5.6.7.8..1.2.3.4",
    ],
)
def test_patterns_do_not_skip_matches(text):
    assert pattern_spans(text) == reference_spans(text)


def reference_scores(
    weights: Weights, direction: int, symbols: np.ndarray
) -> np.ndarray:
    """Score a single window with one direction of the network, one character at a time."""
    hidden = cell = np.zeros(weights.output.shape[2])
    scores = []
    for symbol in symbols:
        gates = np.tanh(
            weights.gates[direction]
            @ np.concatenate([hidden, weights.embedding[:, symbol], [1]])
        )
        candidate, input_gate, output_gate = np.split(gates, 3)
        cell = cell + (candidate - cell) * (input_gate + 1) / 2
        hidden = np.tanh(cell) * (output_gate + 1) / 2
        scores.append(weights.output[direction] @ hidden)
    return np.array(scores)


@pytest.mark.parametrize("shape", [(1, 1), (7, 2), (8, 35)])
def test_batched_bidirectional_emissions_match_sequential_reference(shape):
    rng = np.random.default_rng(3)
    weights = span_tagger._initial_weights(5, rng)
    symbols = rng.integers(32, 128, shape)
    for window, actual in zip(
        symbols.T, np.moveaxis(span_tagger._emissions(weights, symbols), 2, 0)
    ):
        expected = (
            weights.bias
            + reference_scores(weights, 0, window)
            + reference_scores(weights, 1, window[::-1])[::-1]
        )
        assert actual == pytest.approx(expected, abs=1e-5)


def test_spans_do_not_depend_on_batch_position(tagger):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        f"{generate_text(1, 150)} (202) 555-0147 ka",
        "ka 000-12-3456",
    ]
    unbatched_spans = [tagger.tag([text])[0] for text in texts]
    assert any(unbatched_spans) and tagger.tag(texts * 200) == unbatched_spans * 200


def compute_path_scores(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    paths = product(range(len(transitions)), repeat=len(emissions))
    return {
        p: emissions[range(len(p)), p].sum() + transitions[p[:-1], p[1:]].sum()
        for p in paths
    }


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(6, 3, 5))
    transitions = rng.normal(size=(3, 3))
    for window, path in enumerate(best_paths(emissions, transitions).T):
        scores = compute_path_scores(emissions[:, :, window], transitions)
        assert tuple(path) == max(scores, key=scores.get)


@pytest.mark.parametrize("seed", range(5))
def test_pruning_bound_only_skips_windows_without_spans(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(12, 5, 5000))
    transitions = rng.normal(size=(5, 5))
    emissions[:, 0] += np.linspace(0, 20, 5000)
    has_span = best_paths(emissions, transitions)[3:-3].any(axis=0)
    is_candidate = may_hold_span(emissions, transitions, 3)
    assert (
        is_candidate[has_span].all()
        and 0 < has_span.mean() <= is_candidate.mean() < 0.9
    )


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(2)
    weights = Weights(
        *(
            rng.normal(0, 0.4, array.shape)
            for array in span_tagger._initial_weights(3, rng)
        )
    )
    symbols = rng.integers(32, 127, (5, 1))
    tags = rng.integers(3, size=(5, 1))

    def loss(perturbed_weights: Weights) -> float:
        scores = compute_path_scores(
            span_tagger._emissions(perturbed_weights, symbols)[:, :, 0],
            perturbed_weights.transitions,
        )
        return np.logaddexp.reduce(list(scores.values())) - scores[tuple(tags[:, 0])]

    for name, array, gradient in zip(
        Weights._fields, weights, span_tagger._gradients(weights, symbols, tags)
    ):
        delta = rng.normal(0, 1e-6, array.shape)
        loss_diff = loss(weights._replace(**{name: array + delta})) - loss(
            weights._replace(**{name: array - delta})
        )
        assert loss_diff / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("email", "mira [at] example [dot] org"),
        ("card", "4024 0071 5233 9987"),
        ("phone", "(202) 555-0147"),
        ("ssn", "000-12-3456"),
        ("ip", "203[.]0[.]113[.]58"),
    ],
)
def test_tagger_detects_formats_missed_by_patterns_across_window_boundaries(
    tagger, kind, value
):
    starts = range(CORE_CHARS - len(value) - 3, CORE_CHARS + 3)
    texts = [
        f"{generate_text(start, 90)[: start - 2]}a {value} {generate_text(-start, 60)}"
        for start in starts
    ]
    assert not any(map(pattern_spans, texts))
    exact_matches = [
        spans == [(kind, start, start + len(value))]
        for start, spans in zip(starts, tagger.tag(texts))
    ]
    assert sum(exact_matches) >= 0.9 * len(texts)


def test_redacts_pii_and_preserves_clean_and_edge_case_rows(spark, tagger):
    clean_text = f"{generate_text(1, 99)} on 2031-07-14 at 10:45 for $249.99, version 3.11.2, pages 12-48 {generate_text(2, 99)}"
    long_text = generate_text(3, 40_000)
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS), *[(20, clean_text)] * 2]
    pii_rows = [
        (None, "é🫶 write to ana.9@mail.example.com or 192.0.2.7"),
        (21, f"{long_text} 000-12-3456 ka"),
    ]
    redacted_rows = [
        (None, "é🫶 write to [EMAIL] or [IP]"),
        (21, f"{long_text} [SSN] ka"),
    ]
    redacted_df = redact_personal_data(
        documents(spark, unchanged_rows + pii_rows), tagger
    )
    assert records(redacted_df.sort("doc_id")) == records(
        documents(spark, unchanged_rows + redacted_rows).sort("doc_id")
    )
    (result,) = records(find_personal_data(documents(spark, pii_rows[:1]), tagger))
    assert (
        result["spans"][0] == {"kind": "email", "start": 12, "end": 34}
        and result["key"] == "extra"
    )


def test_tagger_learns_new_entity_type_from_annotations(spark):
    def make_example(i: int) -> tuple:
        prefix, badge = (
            generate_text(i, 3 + i % 20) + " ",
            f"EMP#{i * 7919 % 100_000:05d}",
        )
        return f"{prefix}{badge} {generate_text(-i, 9)}", [
            ("badge", len(prefix), len(prefix) + len(badge)),
            (None, 0, 1),
        ]

    rows = [*map(make_example, range(300)), (None, None), ("x", None)]
    labelled_df = table(spark, rows, f"text string, spans {SPANS_TYPE}")
    texts, spans = zip(*map(make_example, range(1000, 1020)))
    assert train_tagger(labelled_df, steps=60).tag(texts) == [
        text_spans[:1] for text_spans in spans
    ]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    untrained_tagger = train_tagger(generate_labelled_examples(empty_df))
    assert untrained_tagger.tag(["(202) 555-0147"]) == [[]]
    assert records(find_personal_data(empty_df, untrained_tagger)) == []


def test_report_includes_base_spans_and_cards_with_invalid_checksums(spark, sample_dir):
    docs = load_sample_documents(sample_dir)
    report = records(personal_data_report(spark, sample_dir))
    assert sorted(row["doc_id"] for row in report) == sorted(docs)
    added_spans, invalid_cards = set(), set()
    for row in report:
        text = docs[row["doc_id"]]["text"]
        base_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert [
            span for span in row["spans"].split(",") if span in base_spans
        ] == base_spans
        card_spans = {
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b[0-9]{16}\b", text)
        }
        invalid_cards |= {
            (row["doc_id"], span) for span in card_spans - set(base_spans)
        }
        added_spans |= {
            (row["doc_id"], span)
            for span in row["spans"].split(",")
            if span and span not in base_spans
        }
    assert (
        len(added_spans & invalid_cards)
        >= 0.9 * max(len(added_spans), len(invalid_cards))
        > 0
    )
