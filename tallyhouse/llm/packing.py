"""Mixture-controlled packing: every training sequence contains its target share of tokens from each source.

Each source is a token queue, and the queues are scheduled by deficit round-robin (Shreedhar and Varghese, 1995).
Each round credits a queue with its share of one sequence. The queue emits as many whole tokens as its credit covers
and carries the remainder over as its deficit. Cumulative credit has a closed form, so each task can resume the
schedule at any round with exactly the deficits that a sequential packer would have.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import flatten_bytes, map_batches, ragged_range
from tallyhouse.llm.byte_pairs import BytePairTokenizer
from tallyhouse.llm.parts import (
    ROW_ADDRESS_COLUMNS,
    join_bucketed,
    choose_task_count,
    materialize_bucketed,
)
from tallyhouse.llm.rows import text_or_empty
from tallyhouse.session import materialize

SEQUENCE_TOKENS = 1024
MAX_QUEUES = 64
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, source string, ids binary"

_CREDIT_PER_TOKEN = 1 << 16
_LOT_TOKENS, _MIN_LOT_BITS = 1 << 24, 10
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


class DeficitRoundRobin:
    """Deficit round-robin schedule for queues with the given token counts and target weights.

    The schedule runs in phases: when a queue is exhausted, its share is redistributed to the others by weight.
    """

    def __init__(
        self, lengths: Sequence[int], weights: Sequence[float], sequence_tokens: int
    ):
        self._lengths = np.array(lengths, np.int64)
        required_credit = self._lengths * _CREDIT_PER_TOKEN
        round_credit = sequence_tokens * _CREDIT_PER_TOKEN
        # Initialize deficits to their average of half a token so that rounds align with sequence boundaries.
        phases = []
        first_round = 0
        credit = np.full_like(required_credit, _CREDIT_PER_TOKEN // 2)
        while (is_active := credit < required_credit).any():
            shares = np.where(is_active, weights, 0.0)
            quantum = np.maximum(
                (shares / shares.sum() * round_credit).astype(np.int64), is_active
            )
            quantum[quantum.argmax()] += round_credit - quantum.sum()
            phases.append((first_round, credit, quantum))
            n_rounds = (
                (required_credit - credit - 1)[is_active] // quantum[is_active]
            ).min() + 1
            first_round = first_round + n_rounds
            credit = credit + n_rounds * quantum
        self._first_round, self._credit, self._quantum = map(np.array, zip(*phases))

    def round_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the round in which the token at each queue position is emitted."""
        required_credit = (position + 1) * _CREDIT_PER_TOKEN
        phase = sum(credit[queue] < required_credit for credit in self._credit) - 1
        return (
            self._first_round[phase]
            + (required_credit - self._credit[phase, queue] - 1)
            // self._quantum[phase, queue]
        )

    def turn(
        self, queue: np.ndarray, round_no: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end positions of the tokens a queue emits in a round, and their global output offset."""
        phase = np.searchsorted(self._first_round, round_no, side="right") - 1
        elapsed = round_no - self._first_round[phase]

        def count_emitted(
            queue_idx: np.ndarray | int, n_turns: np.ndarray
        ) -> np.ndarray:
            credit = (
                self._credit[phase, queue_idx]
                + n_turns * self._quantum[phase, queue_idx]
            )
            return np.minimum(credit // _CREDIT_PER_TOKEN, self._lengths[queue_idx])

        output_offset = sum(
            count_emitted(other, elapsed + (other < queue))
            for other in range(len(self._lengths))
        )
        return (
            count_emitted(queue, elapsed),
            count_emitted(queue, elapsed + 1),
            output_offset,
        )


def _binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    slices = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
    return slices.cast(pa.binary())


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int
) -> tuple[DataFrame, np.dtype]:
    """Tokenize `docs` and return the materialized token ids with their dtype (uint16 if they fit, else uint32)."""
    tokenizer = BytePairTokenizer(tokenizer_path)
    id_dtype = np.dtype("<u2" if max(tokenizer.largest_id, eos_id) < 1 << 16 else "<u4")

    def create_encoder():
        cached_tokenizer = tokenizer.memo()

        def encode(texts: pa.Array) -> pa.Array:
            ids = cached_tokenizer.encode(texts)
            bounds = ids.offsets.to_numpy()
            ids_with_eos = np.insert(
                ids.values.to_numpy().astype(id_dtype), bounds[1:], eos_id
            )
            return _binary_slices(ids_with_eos, bounds + np.arange(len(bounds)))

        return encode

    ids = map_batches(docs.sparkSession, text_or_empty(), "binary", create_encoder)
    tokens = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), ids.alias("ids")
    )
    doc_tokens = (F.octet_length("ids") / id_dtype.itemsize).cast("long")
    return (
        materialize_bucketed(tokens.withColumn("doc_tokens", doc_tokens), "tokens"),
        id_dtype,
    )


def _largest_sources(tokens: DataFrame) -> list[str]:
    source_sizes = (
        tokens.filter(F.isnotnull("source"))
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("n_tokens"))
    )
    return [
        row.source
        for row in source_sizes.orderBy(F.desc("n_tokens"), "source").take(MAX_QUEUES)
    ]


def _queue_end_offsets(
    queued: DataFrame, max_queue_tokens: int, seed: int
) -> DataFrame:
    """Compute each document's `end` offset in its queue, ordered by a hash of `doc_id`, without reading token ids.

    Each queue is partitioned into shards (`lot`) by the leading hash bits, so no task processes all of a large source.
    Rows with the same id and source are flagged with `is_tied`, and all get the end offset of the last tied row.
    """
    shard_bits = max(_MIN_LOT_BITS, (max_queue_tokens // _LOT_TOKENS).bit_length())
    sort_hash = F.xxhash64("doc_id", F.lit(seed))
    sharded = queued.drop("ids").withColumn(
        "lot", F.shiftright(sort_hash, 64 - shard_bits)
    )
    shard_window = (
        Window.partitionBy("queue").orderBy("lot").rowsBetween(*_CUMULATIVE_FRAME)
    )
    doc_window = Window.partitionBy("queue", "lot").orderBy("draw", "doc_id", "source")
    range_window = doc_window.rangeBetween(*_CUMULATIVE_FRAME)
    n_tokens = F.sum("doc_tokens")
    shard_offsets = sharded.groupBy("queue", "lot").agg(
        (F.sum(n_tokens).over(shard_window) - n_tokens).alias("lot_position")
    )
    is_tied = F.count("*").over(range_window) > F.rank().over(doc_window)
    # Repartition explicitly, or AQE would coalesce these narrow rows into a few partitions with very high row counts.
    repartitioned = sharded.repartition(
        choose_task_count(queued), "queue", "lot"
    ).withColumn("draw", sort_hash)
    offsets = repartitioned.withColumns(
        {"end": n_tokens.over(range_window), "is_tied": is_tied}
    ).join(shard_offsets, ["queue", "lot"])
    return offsets.select(
        *ROW_ADDRESS_COLUMNS,
        (F.col("lot_position") + F.col("end")).alias("end"),
        "is_tied",
    )


def _with_queue_positions(
    queued: DataFrame, max_queue_tokens: int, seed: int
) -> DataFrame:
    """Add `position`, the token offset at which each document starts in its queue.

    Token ids are shuffled only for tied rows, where they serve as the tiebreaker.
    """
    end_offsets = materialize(
        _queue_end_offsets(queued, max_queue_tokens, seed), "queue-ends"
    )
    positioned = (
        join_bucketed(queued, end_offsets)
        .withColumn("position", F.col("end") - F.col("doc_tokens"))
        .drop(*ROW_ADDRESS_COLUMNS)
    )
    if end_offsets.filter("is_tied").isEmpty():
        return positioned
    tiebreak_window = (
        Window.partitionBy("queue", "end")
        .orderBy(F.desc("ids"))
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    tied = positioned.filter("is_tied").withColumn(
        "position", F.col("end") - F.sum("doc_tokens").over(tiebreak_window)
    )
    return positioned.filter(~F.col("is_tied")).unionByName(tied)


def _split_into_pieces(
    docs: pa.RecordBatch,
    schedule: DeficitRoundRobin,
    sequence_tokens: int,
    id_dtype: np.dtype,
) -> pa.RecordBatch:
    """Split documents at round-robin turn boundaries and sequence boundaries."""
    queue, position, doc_tokens = (
        docs[name].to_numpy() for name in ("queue", "position", "doc_tokens")
    )
    first_round = schedule.round_of(queue, position)
    n_rounds = schedule.round_of(queue, position + doc_tokens - 1) - first_round + 1
    # A queue credited less than one token per round skips most rounds, so enumerate its tokens instead of its rounds.
    doc_idx, step = ragged_range(np.minimum(n_rounds, doc_tokens))
    token_round = schedule.round_of(queue[doc_idx], position[doc_idx] + step)
    round_no = np.where(
        (n_rounds > doc_tokens)[doc_idx], token_round, first_round[doc_idx] + step
    )
    is_new_turn = (step == 0) | (round_no != np.roll(round_no, 1))
    doc_idx = doc_idx[is_new_turn]
    round_no = round_no[is_new_turn]

    turn_start, turn_end, turn_offset = schedule.turn(queue[doc_idx], round_no)
    start = np.maximum(turn_start, position[doc_idx])
    length = np.minimum(turn_end, (position + doc_tokens)[doc_idx]) - start
    output_offset = turn_offset + start - turn_start
    head_len = np.minimum(length, sequence_tokens - output_offset % sequence_tokens)
    turn, is_overflow = ragged_range((length > 0).astype(int) + (length > head_len))
    skipped = is_overflow * head_len[turn]
    doc_idx = doc_idx[turn]
    output_offset = output_offset[turn] + skipped
    length = np.where(is_overflow, length[turn] - skipped, head_len[turn])
    ids = flatten_bytes(docs["ids"])[0].view(id_dtype).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": start[turn] + skipped - position[doc_idx],
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": output_offset // sequence_tokens,
            "offset": output_offset % sequence_tokens,
            "source": docs["source"].take(doc_idx),
            "ids": _binary_slices(ids, np.append(0, np.cumsum(length))),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    weights: Mapping[str | None, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`, `source`) and pack them into sequences. Only the last one may be partial.

    Returns one row per document piece: its `start` and `length` within the document's `doc_tokens` ids, which end
    with `eos_id`; its `sequence_id` and `offset` in that sequence; and its `ids` as little-endian unsigned 32-bit
    integers. The result does not depend on how the input is partitioned.

    `weights` gives the target proportion of each source. Unlisted and null sources share a queue, which uses the
    weight for the key None or, failing that, the smallest weight. By default, the MAX_QUEUES largest sources each get
    a queue, the rest share one, and queues are weighted by token count. When a source is exhausted, its share is
    redistributed to the others.

    Special token strings in the text are encoded as special tokens, matching the tokenizer's default. Null or empty
    text yields only `eos_id`, and long texts span multiple sequences. Every row is packed, including duplicates and
    rows with a null id. Empty input returns no rows. Other columns are ignored.
    """
    if sequence_tokens < 1 or any(
        not weight > 0 for weight in (weights or {}).values()
    ):
        raise ValueError("The sequence length and all weights must be positive.")
    tokens, id_dtype = _tokenize_documents(docs, tokenizer_path, eos_id)
    if weights:
        sources = sorted(
            weights.keys() - {None}, key=lambda source: (-weights[source], source)
        )
    else:
        sources = _largest_sources(tokens)
    source_position = F.array_position(
        F.lit(sources).cast("array<string>"), F.col("source")
    )
    queued = tokens.withColumn(
        "queue",
        F.when(source_position > 0, source_position - 1).otherwise(len(sources)),
    )
    queue_sizes = dict(queued.groupBy("queue").agg(F.sum("doc_tokens")).collect())
    if not queue_sizes:
        return docs.sparkSession.createDataFrame([], PIECE_SCHEMA)
    lengths = [queue_sizes.get(queue, 0) for queue in range(len(sources) + 1)]
    queue_weights = (
        [*map(weights.get, sources), weights.get(None, min(weights.values()))]
        if weights
        else lengths
    )
    schedule = DeficitRoundRobin(lengths, queue_weights, sequence_tokens)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _split_into_pieces(batch, schedule, sequence_tokens, id_dtype)

    return _with_queue_positions(queued, max(lengths), seed).mapInArrow(
        split_batches, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, padded `ids`, and `piece_offsets` for building an attention mask."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little")))
    piece_offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences.select(
        "sequence_id", "n_tokens", padded.alias("ids"), piece_offsets
    )
