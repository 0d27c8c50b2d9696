"""A character-level BiLSTM-CRF (Lample et al., 2016), small enough to run over a full corpus.

The cells couple their input and forget gates (Greff et al., 2017), which keeps their state bounded on windows longer
than those they were trained on. Arrays have shape (position, feature, window), so each step is one matrix product
over a batch of windows. Tags use BIO encoding: 0 is outside any span; 2k + 1 and 2k + 2 begin and continue a span
of kind k.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, compress
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import ragged_range

CORE_CHARS, MARGIN_CHARS = 272, 24
TRAINING_CHARS = 72

_HIDDEN, _EMBEDDED, _N_SYMBOLS = 16, 10, 128
_WINDOWS_AT_ONCE, _TRAINING_BATCH = 512, 48
# One step over this many windows fits a 1 MB cache. Rows span an odd number of cache lines to avoid conflict misses.
_TRAINING_BATCH_SIZE = 784
_LEARNING_RATE, _MAX_GRADIENT_NORM = 0.03, 5.0
_CACHE_LINE_BYTES = 64
_ROUNDING_TOLERANCE = 0.05
_BLANK = ord(" ")
# ASCII placeholder for each Unicode general category or major class.
_CATEGORY_PLACEHOLDERS = {"Lu": "X", "L": "x", "M": "x", "Nd": "0", "Pd": "-", "Z": " "}


class Span(NamedTuple):
    """A labelled text range in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


class Weights(NamedTuple):
    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


def _encode_symbols(text: str) -> np.ndarray:
    """Encode text as one symbol per code point, normalising digits to "0" and whitespace to a space."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols = codes.astype(np.uint8)
    is_non_ascii = codes >= _N_SYMBOLS
    non_ascii_codes, inverse = np.unique(codes[is_non_ascii], return_inverse=True)
    categories = map(unicodedata.category, map(chr, non_ascii_codes.tolist()))
    placeholders = [
        ord(
            _CATEGORY_PLACEHOLDERS.get(name) or _CATEGORY_PLACEHOLDERS.get(name[0], "?")
        )
        for name in categories
    ]
    symbols[is_non_ascii] = np.array(placeholders, np.uint8)[inverse]
    symbols[(symbols > ord("0")) & (symbols <= ord("9"))] = ord("0")
    return np.maximum(symbols, _BLANK)


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, on which SIMD instructions run up to twice as fast."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[start : start + n_bytes].view(dtype).reshape(shape)


def _emissions(
    weights: Weights, symbols: np.ndarray, activations: list | None = None
) -> np.ndarray:
    """Score each tag at each position, running both directions together. Fill `activations`, if given, for backprop."""
    (n_chars, n_windows), n_tags = symbols.shape, len(weights.bias)

    def allocate(*shape: int) -> np.ndarray:
        return _aligned_zeros((*shape, n_windows), weights.gates.dtype)

    # The two directions are adjacent in memory, so one call processes each feature as a contiguous block.
    state, gates, cell = (
        allocate(_HIDDEN + _EMBEDDED + 1, 2),
        allocate(3, _HIDDEN, 2),
        allocate(_HIDDEN, 2),
    )
    state[-1] = 1
    hidden, embedded, (candidate, input_gate, output_gate), sigmoids = (
        state[:_HIDDEN],
        state[_HIDDEN:-1],
        gates,
        gates[1:],
    )
    state_by_dir, gates_by_dir, cell_by_dir, hidden_by_dir = (
        array.swapaxes(-3, -2) for array in (state, gates, cell, hidden)
    )
    forward_scores, backward_scores = scores = allocate(2, n_tags)
    gate_weights = np.stack(np.split(weights.gates, 3, axis=1))
    half = np.array(0.5, state.dtype)
    emissions = np.empty((n_chars, n_tags, n_windows), state.dtype)
    partial_sums = [allocate(n_tags) + weights.bias[:, None]] * n_chars
    for step, input_ids in enumerate(np.stack([symbols, symbols[::-1]], axis=1)):
        weights.embedding.take(input_ids, axis=1, out=embedded, mode="wrap")
        np.matmul(gate_weights, state_by_dir, out=gates_by_dir)
        np.tanh(gates, out=gates)
        sigmoids *= half
        sigmoids += half
        if activations is not None:
            activations.append(
                (
                    state_by_dir.copy(),
                    np.concatenate(gates_by_dir.copy(), axis=1),
                    cell_by_dir.copy(),
                )
            )
        candidate -= cell
        candidate *= input_gate
        cell += candidate
        np.tanh(cell, out=hidden)
        hidden *= output_gate
        np.matmul(weights.output, hidden_by_dir, out=scores)
        partial_sums[step] = np.add(
            partial_sums[step], forward_scores, out=emissions[step]
        )
        partial_sums[~step] = np.add(
            partial_sums[~step], backward_scores, out=emissions[~step]
        )
    return emissions


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts with the scaled forward-backward algorithm."""
    n_chars, n_tags, _ = emissions.shape
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = exp_emissions.copy()
    beta = np.ones_like(exp_emissions)
    for step in range(n_chars):
        if step:
            alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scale = alpha[step].sum(axis=0)
        alpha[step] /= scale
        exp_emissions[step] /= scale
    for step in range(n_chars - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (exp_emissions[step] * beta[step])
    observed = (tags[:, None, :] == np.arange(n_tags)[:, None]).astype(emissions.dtype)
    expected_transitions = exp_transitions * (
        alpha[:-1] @ (exp_emissions * beta)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    return alpha * beta - observed, expected_transitions - (
        observed[:-1] @ observed[1:].swapaxes(1, 2)
    ).sum(axis=0)


def _gradients(weights: Weights, symbols: np.ndarray, tags: np.ndarray) -> Weights:
    """Compute the gradient of the negative log-likelihood of `tags` by backpropagation through time."""
    activations: list = []
    d_emissions, d_transitions = _crf_gradients(
        _emissions(weights, symbols, activations), weights.transitions, tags
    )
    state, gates, prev_cell = map(np.stack, zip(*activations))
    candidate, input_gate, output_gate = np.split(gates, 3, axis=2)
    cell_delta = candidate - prev_cell
    tanh_cell = np.tanh(prev_cell + input_gate * cell_delta)
    d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_hidden = weights.output.swapaxes(1, 2) @ d_scores
    dh_dc = output_gate * (1 - tanh_cell**2)
    forget_gate = 1 - input_gate
    local_grads = [
        input_gate * (1 - candidate**2),
        2 * cell_delta * input_gate * forget_gate,
        2 * tanh_cell * output_gate * (1 - output_gate),
    ]
    d_gates = np.concatenate(local_grads, axis=2)
    d_state = np.zeros_like(state)
    d_cell = 0
    for step in reversed(range(len(symbols))):
        d_cell = d_cell + d_hidden[step] * dh_dc[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden[step]], axis=1)
        np.matmul(weights.gates.swapaxes(1, 2), d_gates[step], out=d_state[step])
        d_hidden[step - 1] += d_state[step, :, :_HIDDEN]
        d_cell *= forget_gate[step]
    input_ids = np.stack([symbols, symbols[::-1]], axis=1).ravel()
    d_embedded = np.moveaxis(d_state[:, :, _HIDDEN:-1], 2, 0)
    return Weights(
        embedding=np.stack(
            [np.bincount(input_ids, row.ravel(), _N_SYMBOLS) for row in d_embedded]
        ),
        gates=(d_gates @ state.swapaxes(2, 3)).sum(axis=0),
        output=(d_scores @ (output_gate * tanh_cell).swapaxes(2, 3)).sum(axis=0),
        bias=d_emissions.sum(axis=(0, 2)),
        transitions=d_transitions,
    )


def best_paths(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tags, shaped (position, window), using Viterbi decoding. Ties go to the lower tag."""
    scores = emissions.copy()
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(scores), scores.shape[2]), np.int64)
    tags[-1] = scores[-1].argmax(axis=0)
    for step in range(len(scores) - 2, -1, -1):
        tags[step] = (scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def may_hold_span(
    emissions: np.ndarray, transitions: np.ndarray, margin: int
) -> np.ndarray:
    """Flag windows whose best path may contain a span between the margins, at a fraction of the cost of Viterbi.

    A run of tags can only be on the best path if it scores at least as high as tag 0 would there. This computes an
    upper bound on the gain of all runs at once, by assuming the best tag and incoming transition at each position.
    """
    relative_transitions = transitions - transitions[0, 0]
    max_incoming = relative_transitions[1:].max(axis=0)
    gains = (
        reduce(
            np.maximum,
            (
                emissions[:, tag] + max_incoming[tag]
                for tag in range(1, len(max_incoming))
            ),
        )
        - emissions[:, 0]
    )
    inclusive_sums = np.cumsum(gains, axis=0)
    exclusive_sums = inclusive_sums - gains
    exclusive_sums[1:] -= (relative_transitions[0] - max_incoming)[1:].max()
    exclusive_sums[0] += max_incoming[1:].min()
    exclusive_sums[len(exclusive_sums) - margin :] = np.inf
    inclusive_sums[:-1] += relative_transitions[1:, 0].max()
    return (inclusive_sums - np.minimum.accumulate(exclusive_sums, axis=0))[
        margin:
    ].max(axis=0) >= -_ROUNDING_TOLERANCE


class SpanTagger(NamedTuple):
    """A trained model and the span kinds that its tags represent."""

    kinds: tuple[str, ...]
    weights: Weights

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans in each full text, sorted by start.

        Each text is split into fixed-size cores, and a window is a core plus a context margin on both sides. Windows
        are decoded independently. Adjacent windows that both contain spans are merged and decoded again as one
        sequence, so a span of any length is neither split nor duplicated.
        """
        spans_by_doc: list[list[Span]] = [[] for _ in texts]
        if not self.kinds or not any(texts):
            return spans_by_doc
        n_cores = np.array([-(-len(text) // CORE_CHARS) for text in texts])
        doc_idx, core_idx = ragged_range(n_cores)
        margin = " " * MARGIN_CHARS
        padded = margin.join(
            text.ljust(n * CORE_CHARS) for text, n in zip(texts, n_cores.tolist())
        )
        symbols = _encode_symbols(margin + padded + margin)
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols, CORE_CHARS + 2 * MARGIN_CHARS
        )
        windows = windows[np.arange(len(doc_idx)) * CORE_CHARS + doc_idx * MARGIN_CHARS]
        for chain_start, tags in self._decode_chains(windows, core_idx):
            offset = int(core_idx[chain_start]) * CORE_CHARS - MARGIN_CHARS
            length = len(texts[doc_idx[chain_start]])
            for kind, start, end in self._spans(tags):
                # Skip spans entirely within a margin: the adjacent window had more context and found nothing there.
                if end > MARGIN_CHARS and start < min(
                    len(tags) - MARGIN_CHARS, length - offset
                ):
                    spans_by_doc[doc_idx[chain_start]].append(
                        Span(kind, max(start + offset, 0), min(end + offset, length))
                    )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_doc]

    def _doubtful_windows(
        self, windows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and emissions of each candidate window whose core may contain a span."""
        for offset in range(0, len(windows), _TRAINING_BATCH_SIZE):
            emissions = _emissions(
                self.weights,
                np.ascontiguousarray(windows[offset : offset + _TRAINING_BATCH_SIZE].T),
            )
            for window_idx in np.flatnonzero(
                may_hold_span(emissions, self.weights.transitions, MARGIN_CHARS)
            ).tolist():
                yield offset + window_idx, emissions[:, :, window_idx].copy()
            # Free the array so the next batch can reuse its memory.
            del emissions

    def _windows_with_spans(
        self, windows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the candidate windows whose own Viterbi path contains a span in the core."""
        for batch in batched(self._doubtful_windows(windows), _WINDOWS_AT_ONCE):
            tags = best_paths(
                np.stack([emissions for _, emissions in batch], axis=2),
                self.weights.transitions,
            )
            yield from compress(batch, tags[MARGIN_CHARS:-MARGIN_CHARS].any(axis=0))

    def _decode_chains(
        self, windows: np.ndarray, core_idx: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first window index and the full Viterbi path for each run of adjacent windows with spans."""
        chains: dict[int, list[np.ndarray]] = {}
        chain_start = next_idx = None
        for window_idx, emissions in self._windows_with_spans(windows):
            if window_idx == next_idx and core_idx[window_idx] > 0:
                chains[chain_start][-1:] = (
                    chains[chain_start][-1][:-MARGIN_CHARS],
                    emissions[MARGIN_CHARS:],
                )
            else:
                chain_start, chains[window_idx] = window_idx, [emissions]
            next_idx = window_idx + 1
        for n_windows in set(map(len, chains.values())):
            chain_starts = [
                chain_start
                for chain_start, chain in chains.items()
                if len(chain) == n_windows
            ]
            for offset in range(0, len(chain_starts), _WINDOWS_AT_ONCE):
                batch = chain_starts[offset : offset + _WINDOWS_AT_ONCE]
                chain_emissions = np.stack(
                    [np.concatenate(chains.pop(chain_start)) for chain_start in batch],
                    axis=2,
                )
                yield from zip(
                    batch, best_paths(chain_emissions, self.weights.transitions).T
                )

    def _spans(self, tags: np.ndarray) -> Iterator[Span]:
        kind_ids = (tags + 1) // 2
        starts = np.flatnonzero(
            (tags % 2 == 1) | (kind_ids != np.append(-1, kind_ids[:-1]))
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(tags)]):
            if kind_ids[start]:
                yield Span(self.kinds[kind_ids[start] - 1], start, end)


def _initial_weights(n_tags: int, rng: np.random.Generator) -> Weights:
    weights = Weights(
        embedding=rng.normal(0, 1, (_EMBEDDED, _N_SYMBOLS)),
        gates=rng.normal(0, 0.15, (2, 3 * _HIDDEN, _HIDDEN + _EMBEDDED + 1)),
        output=rng.normal(0, 0.1, (2, n_tags, _HIDDEN)),
        bias=np.append(3.0, np.zeros(n_tags - 1)),
        transitions=np.zeros((n_tags, n_tags)),
    )
    # Initialise letters with similar embeddings, so a letter unseen in training is still treated as a letter.
    letters = [code for code in range(_N_SYMBOLS) if chr(code).isalpha()]
    weights.embedding[:, letters] = (
        weights.embedding[:, [ord("x")]] + 0.2 * weights.embedding[:, letters]
    )
    # Initialise the input gate biases for memory timescales of 2 to 20 characters.
    weights.gates[:, _HIDDEN : 2 * _HIDDEN, -1] = np.linspace(0, -1.5, _HIDDEN)
    return Weights(*(array.astype(np.float32) for array in weights))


def fit_tagger(
    windows: Sequence[tuple[str, Sequence[Span]]], steps: int, seed: int = 0
) -> SpanTagger:
    """Train with Adam on labelled texts of at most TRAINING_CHARS. With no labelled spans, the tagger predicts none."""
    kinds = tuple(sorted({span.kind for _, spans in windows for span in spans}))
    rng = np.random.default_rng(seed)
    weights = _initial_weights(2 * len(kinds) + 1, rng)
    if not kinds:
        return SpanTagger(kinds, weights)
    symbols = _encode_symbols(
        "".join(text.ljust(TRAINING_CHARS) for text, _ in windows)
    ).reshape(-1, TRAINING_CHARS)
    tags = np.zeros(symbols.shape, np.int64)
    for row, (_, spans) in zip(tags, windows):
        for kind, start, end in spans:
            row[start:end] = 2 * kinds.index(kind) + 2
            row[start] -= 1
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(symbols), size=_TRAINING_BATCH)
        gradients = _gradients(
            weights, np.ascontiguousarray(symbols[batch].T, np.intp), tags[batch].T
        )
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        scale = 1 / max(_TRAINING_BATCH, norm / _MAX_GRADIENT_NORM)
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (1 - (step - 1) / steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (scale * gradient - first_moment)
            second_moment += 0.01 * (np.square(scale * gradient) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return SpanTagger(kinds, weights)
