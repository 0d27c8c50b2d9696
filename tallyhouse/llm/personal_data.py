"""Detect and redact personal data (PII) using fixed patterns, plus a BiLSTM-CRF tagger for spans they miss."""

import random
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.personal_patterns import (
    NON_PERSONAL_FORMATS,
    PERSONAL_DATA_FORMATS,
    generate_synthetic_value,
    pattern_spans,
)
from tallyhouse.llm.rows import text_or_empty
from tallyhouse.llm.span_tagger import TRAINING_CHARS, Span, SpanTagger, fit_tagger
from tallyhouse.session import checkpoint

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
MIN_TAGGED_CHARS = 7

_GAP = re.compile(rb"\x00{%d,}" % MIN_TAGGED_CHARS)
_LABELLED_TEXTS_TYPE = f"array<struct<text: string, spans: {SPANS_TYPE}>>"
_OPENERS = ("",) * 8 + ("(", '"', "<", ": ")
_CLOSERS = ("",) * 8 + (".", ".", ",", ",", ")", '"', ">", ";", "!!", "?")


def _sample_by_hash(
    df: DataFrame, n_rows: int, total_rows: int, *key_cols: str
) -> DataFrame:
    """Deterministically sample about `n_rows` of `total_rows` rows by hashing `key_cols`."""
    return df.filter(F.pmod(F.xxhash64(*key_cols), F.lit(max(total_rows, 1))) < n_rows)


def _choose_format(rng: random.Random) -> tuple[str | None, str]:
    """Choose a random PII kind and one of its formats, or None with a non-PII format or a plain word."""
    kind = rng.choice([*PERSONAL_DATA_FORMATS, "email", "phone", "card", *[None] * 6])
    return kind, rng.choice(
        PERSONAL_DATA_FORMATS[kind]
        if kind
        else NON_PERSONAL_FORMATS if rng.random() < 0.85 else ("W",)
    )


def _generate_synthetic_examples(
    text: str, n_examples: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield labelled passages of `text` with synthetic values inserted.

    Each passage gets one value, two with independently chosen formats, or two with the same format to mimic a list.
    """
    rng, words = random.Random(text), text.split()
    for _ in range(n_examples):
        pos = rng.randint(0, len(words))
        prefix = " ".join(words[max(0, pos - rng.randint(0, 8)) : pos])
        suffix = " ".join(words[pos : pos + 12])
        context_words = re.findall("[A-Za-z]{1,14}", f"{prefix} {suffix}")
        inserted, spans = " ", []
        first = _choose_format(rng)
        second = _choose_format(rng)
        for kind, template in rng.choices(
            [[first], [first, second], [first, first]], weights=(3, 1, 2)
        )[0]:
            inserted += rng.choice(_OPENERS)
            value = generate_synthetic_value(template, context_words, rng)
            spans += (
                [Span(kind, len(inserted), len(inserted) + len(value))] if kind else []
            )
            inserted += f"{value}{rng.choice(_CLOSERS)} "
        prefix_len = max(
            0, min(len(prefix), TRAINING_CHARS // 2, TRAINING_CHARS - len(inserted))
        )
        prefix = prefix[len(prefix) - prefix_len :]
        # Skip checksum validation: a mistyped card number is still sensitive, and the tagger cannot learn checksums.
        context_spans = pattern_spans(
            prefix + "|" * len(inserted) + suffix, check_sums=False
        )
        synthetic_spans = [
            Span(kind, start + prefix_len, end + prefix_len)
            for kind, start, end in spans
        ]
        yield (prefix + inserted + suffix)[
            :TRAINING_CHARS
        ], context_spans + synthetic_spans


def generate_labelled_examples(
    docs: DataFrame, n_examples: int = 16_000, n_docs: int = 2_000
) -> DataFrame:
    """Generate about `n_examples` short texts labelled with `spans` from an unannotated corpus.

    Synthetic values are inserted into passages from a sample of about `n_docs` documents, and PII already in those
    passages is labelled by pattern matching. Empty input returns no examples.
    """
    total_docs = docs.count()
    examples_per_doc = -(-n_examples // max(1, min(total_docs, n_docs)))
    sample = (
        _sample_by_hash(docs, n_docs, total_docs, "doc_id", "text")
        .select(text_or_empty().alias("text"))
        .distinct()
    )
    examples = map_batches(
        docs.sparkSession,
        F.col("text"),
        _LABELLED_TEXTS_TYPE,
        lambda: lambda texts: [
            list(_generate_synthetic_examples(text, examples_per_doc))
            for text in texts.to_pylist()
        ],
    )
    return checkpoint(
        sample.select(examples.alias("examples")).select(F.inline("examples"))
    )


def _training_windows(labelled: DataFrame) -> DataFrame:
    """Split texts into non-overlapping windows and clip their spans to each window."""
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(TRAINING_CHARS))
    window_start = F.col("at")
    window_len = F.length("text")

    def overlaps_window(span: Column) -> Column:
        has_overlap = (span["start"] < window_start + window_len) & (
            span["end"] > window_start
        )
        return span["kind"].isNotNull() & (span["start"] < span["end"]) & has_overlap

    def clip_to_window(span: Column) -> Column:
        start = F.greatest(span["start"] - window_start, F.lit(0))
        end = F.least(span["end"] - window_start, window_len)
        return F.struct(
            span["kind"].alias("kind"), start.alias("start"), end.alias("end")
        )

    window_spans = F.transform(
        F.filter(F.coalesce("spans", F.array()), overlaps_window), clip_to_window
    )
    exploded = labelled.filter(F.length("text") > 0).select(
        "text", "spans", F.explode(starts).alias("at")
    )
    windows = exploded.withColumn(
        "text", F.substring("text", window_start + 1, F.lit(TRAINING_CHARS))
    )
    return windows.select("text", window_spans.alias("spans"))


def train_tagger(
    labelled: DataFrame, max_windows: int = 20_000, steps: int = 500, seed: int = 0
) -> SpanTagger:
    """Train a tagger on `labelled` (`text`, and `spans` with `kind` and code point offsets `start` and `end`).

    Training uses a sample of at most `max_windows` distinct windows of TRAINING_CHARS characters. Null texts and spans
    with a null field are skipped, and null `spans` is treated as empty. A tagger trained on no spans detects nothing.
    """
    windows = _training_windows(labelled)
    candidates = _sample_by_hash(
        windows, 2 * max_windows, windows.count(), "text"
    ).distinct()
    sample = candidates.orderBy(F.xxhash64("text", "spans")).take(max_windows)
    return fit_tagger(
        [(text, [Span(*span) for span in spans]) for text, spans in sample], steps, seed
    )


def _merge_tagged_spans(
    text: str, base_spans: list[Span], tagged_spans: Sequence[Span]
) -> list[Span]:
    """Combine pattern spans with any uncovered segments of tagger spans that are at least MIN_TAGGED_CHARS long."""
    if not tagged_spans:
        return base_spans
    is_covered = bytearray(len(text))
    for _, start, end in base_spans:
        is_covered[start:end] = b"\1" * (end - start)
    new_spans = [
        Span(kind, *gap.span())
        for kind, start, end in tagged_spans
        for gap in _GAP.finditer(is_covered, start, end)
    ]
    return sorted(base_spans + new_spans, key=lambda span: span.start)


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans share one placeholder, named after the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add `base_spans` (pattern matches), `spans` (pattern and tagger matches) and `redacted_text` to `docs`.

    Spans use code point offsets with exclusive ends, sorted by start and then by kind: email, ip, card, phone. Texts
    are scanned without truncation. Null or empty text has no spans and is unchanged. Rows are processed independently
    with no shuffle, so duplicate rows and empty input pass through. Existing columns with these names are replaced.
    """

    def scan_batch(batch: pa.Array) -> list[tuple]:
        texts, results = batch.to_pylist(), []
        for text, tagged_spans in zip(texts, tagger.tag(texts)):
            base_spans = pattern_spans(text)
            spans = _merge_tagged_spans(text, base_spans, tagged_spans)
            results.append(
                (base_spans, spans, _redact_spans(text, spans) if spans else None)
            )
        return results

    result_schema = f"struct<base: {SPANS_TYPE}, all: {SPANS_TYPE}, redacted: string>"
    scan_expr = map_batches(
        docs.sparkSession, text_or_empty(), result_schema, lambda: scan_batch
    )
    scanned = docs.drop("base_spans", "spans", "redacted_text").withColumn(
        "base_spans", scan_expr
    )
    result = F.col("base_spans")
    return scanned.withColumns(
        {
            "base_spans": result["base"],
            "spans": result["all"],
            "redacted_text": F.coalesce(result["redacted"], "text"),
        }
    )


def redact_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`, preserving all rows and columns of `docs`."""
    scanned = find_personal_data(
        docs.select(F.struct("*").alias("row"), "text"), tagger
    )
    return scanned.select(
        F.col("row").withField("text", F.col("redacted_text")).alias("row")
    ).select("row.*")
