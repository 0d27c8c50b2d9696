"""Secret scanning that uses a trigram index to prefilter the candidate documents for each rule."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let
from tallyhouse.llm.rows import unique_column_names
from tallyhouse.llm.trigrams import (
    MATCH_ALL,
    candidate_bitmaps,
    is_in_bitmap,
    slot_id,
    trigram_index,
    trigram_query,
)
from tallyhouse.operators.skew import get_broadcast_threshold
from tallyhouse.session import materialize

_RUNNING_TOTAL_BLOCK_SIZE = 512


class SecretRule(NamedTuple):
    """A Java regex rule. A match is dropped if its capture `group` has fewer than `min_chars` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [\w.~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{6,}@"),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def _running_totals(amounts: Column) -> Column:
    """Compute an array's running totals in blocks, since appending to one long array would take quadratic time."""

    def prefix_sums(start: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(start),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        subtotals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return let(
            prefix_sums(F.lit(0), subtotals),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(
                    prefix_sums(offsets[i], block), 2, F.size(block)
                ),
            ),
        )

    block_starts = F.sequence(
        F.lit(1), F.size(amounts) + 1, F.lit(_RUNNING_TOTAL_BLOCK_SIZE)
    )
    return F.flatten(
        let(
            F.transform(
                block_starts,
                lambda start: F.slice(amounts, start, _RUNNING_TOTAL_BLOCK_SIZE),
            ),
            accumulate_blocks,
        )
    )


def _match_rule(
    text: Column, rule_idx: int, rule: SecretRule, is_candidate: Column
) -> Column:
    """Return a rule's matches in a candidate text and the gaps between them, or null if there is no match."""
    pattern = F.lit(rule.pattern)
    result = F.struct(
        F.lit(rule_idx).alias("rule"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.min_chars).alias("min_chars"),
        F.regexp_extract_all(text, pattern, 0).alias("matches"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secrets"),
        F.split(text, rule.pattern).alias("gaps"),
    )
    return F.when(is_candidate & text.rlike(rule.pattern), result)


def _spans(found: Column) -> Column:
    """Compute match offsets from cumulative match and gap lengths, then drop secrets shorter than `min_chars`."""

    def build_span(end: Column, i: Column) -> Column:
        start = end - F.length(found["matches"][i])
        return F.struct(
            start.cast("long").alias("start"),
            found["rule"],
            found["kind"],
            end.cast("long").alias("end"),
        )

    end_deltas = F.transform(
        found["matches"], lambda match, i: F.length(found["gaps"][i]) + F.length(match)
    )
    spans = F.transform(let(end_deltas, _running_totals), build_span)
    return F.filter(
        spans, lambda _, i: F.length(found["secrets"][i]) >= found["min_chars"]
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add `secrets` to `docs` (`doc_id`, `text`): each match's `kind`, `start` and exclusive `end` in code points.

    Matches are leftmost and non-overlapping within a rule, and sorted by start and then by rule. Rules with required
    trigrams run only on candidates from the posting lists; other rules scan every text. No rule may match the empty
    string. Pass a precomputed `trigram_index` of the same documents to avoid rebuilding it. Candidates are broadcast
    as bitmaps, folded to fit the broadcast threshold, so the text is never shuffled.

    Texts are scanned in full regardless of length, and null or empty text has no secrets. Each row is returned once,
    so duplicate rows and empty DataFrames pass through. A row with a null id is a candidate for all rules. Other
    columns are preserved, but an existing `secrets` column is replaced.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    is_candidate, doc_id, (hits_col,) = (
        dict.fromkeys(rules, F.lit(True)),
        F.col("doc_id"),
        unique_column_names(docs, "hits"),
    )
    if queries:
        if index is None:
            index = trigram_index(
                docs,
                (trigram for query in queries.values() for trigram in query.trigrams()),
            )
        n_slots = max(
            1, get_broadcast_threshold(docs.sparkSession) // (8 * (len(queries) + 2))
        )
        bitmaps = materialize(
            candidate_bitmaps(index, list(queries.values()), n_slots),
            "secret-candidates",
        )
        bitmaps = F.broadcast(bitmaps.select(F.struct("*").alias(hits_col)))
        docs = docs.join(
            bitmaps, F.col(hits_col)["slot"] == slot_id(doc_id, n_slots), "left"
        )
        for query_idx, rule in enumerate(queries):
            # Null does not short-circuit the regex, so a missing bitmap must evaluate to false.
            is_candidate[rule] = F.coalesce(
                is_in_bitmap(doc_id, F.col(hits_col)["maps"][query_idx]),
                doc_id.isNull(),
            )
    rule_matches = (
        _match_rule(F.col("text"), i, rule, is_candidate[rule])
        for i, rule in enumerate(rules)
    )
    sorted_spans = F.sort_array(
        F.flatten(F.transform(F.array_compact(F.array(*rule_matches)), _spans))
    )
    secrets = F.transform(
        sorted_spans, lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    return docs.withColumn("secrets", secrets).drop(hits_col)
