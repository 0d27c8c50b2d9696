"""SentencePiece encoding and decoding for BPE models, without replaying merges on the text.

A list of pieces is the encoding of its text if and only if every adjacent pair is compatible, meaning that their
concatenation encodes to exactly those two pieces (Berglund and van der Merwe, 2023). Each prefix therefore has a
unique last piece: the Aho-Corasick match ending there that is compatible with the last piece of the preceding
prefix. The ids are recovered by backtracking through this prefix table.
"""

import re
from math import inf
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import WordTokenCache, map_batches
from tallyhouse.llm.rows import text_or_empty

SPACE_MARK = "▁"

_MAX_CACHED_PAIRS = 300_000
_VALIDATION_TEXT = " The  ﬁrst\tunbelievably   long probe, 1234 \U0001faf6 "


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary. Pieces use literal spaces, and `surfaces` holds the decoded bytes of each id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]


def load_piece_model(path: str) -> PieceModel:
    """Load the vocabulary of a BPE model with byte fallback and no normalisation other than a leading space."""
    processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    model = PieceModel({}, {}, [], [])
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            model.surfaces.append(bytes([len(model.byte_ids)]))
            model.byte_ids.append(piece_id)
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            model.surfaces.append(processor.decode([piece_id]).encode())
        else:
            model.surfaces.append(piece.encode())
            model.ids[piece], model.scores[piece] = piece_id, processor.get_score(
                piece_id
            )
    if len(model.byte_ids) != 256 or PrefixTableEncoder(model).encode(
        f" {_VALIDATION_TEXT}"
    ) != processor.encode(_VALIDATION_TEXT):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and no normalisation."
        )
    return model


class PrefixTableEncoder:
    """A BPE encoder for text that already has the leading space prepended."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._histories: dict[str, list[tuple[str, str, float]] | None] = {}
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in model.ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()

    def _history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return a piece's merge history as one (first part, last part, next merge score) tuple per stage.

        Return None if merging never produces the piece.
        """
        if piece not in self._histories:
            parts, stages = list(piece), []
            while not stages or stages[-1][2] > -inf:
                scores = [
                    self._model.scores.get(left + right, -inf)
                    for left, right in zip(parts, parts[1:])
                ]
                best_score = max(scores, default=-inf)
                stages.append((parts[0], parts[-1], best_score))
                if best_score > -inf:
                    idx = scores.index(best_score)
                    parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
            self._histories[piece] = stages if len(parts) == 1 else None
        return self._histories[piece]

    def compatible(self, left: str, right: str) -> bool:
        """Check whether two adjacent pieces both form without any merge across their boundary.

        Ties go to the leftmost merge. An empty `left` denotes the start of the text.
        """
        right_stages = self._history(right)
        if not left or right_stages is None:
            return right_stages is not None
        left_stages = self._history(left)
        scores = self._model.scores
        i = j = 0
        while True:
            (_, left_edge, left_score), (right_edge, _, right_score) = (
                left_stages[i],
                right_stages[j],
            )
            boundary_score = scores.get(left_edge + right_edge, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def last_pieces(self, text: str) -> list[str]:
        """Return the last piece for each prefix length from 0: its last character, unless a longer piece is valid."""
        if len(self._verdicts) > _MAX_CACHED_PAIRS:
            self._verdicts.clear()
        table = ["", *text]
        pair_cache = self._verdicts
        resolved_end = -1
        for end, (piece, length) in self._automaton.iter(text):
            if end > resolved_end:
                pair = table[end + 1 - length], piece
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    is_compatible = pair_cache[pair] = self.compatible(*pair)
                if is_compatible:
                    table[end + 1], resolved_end = piece, end
        return table

    def encode(self, text: str) -> list[int]:
        table = self.last_pieces(text)
        vocab = self._model.ids
        ids = []
        length = len(text)
        while length:
            piece = table[length]
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids.extend(
                    self._model.byte_ids[byte] for byte in reversed(piece.encode())
                )
            length -= len(piece)
        return ids[::-1]


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode the full `text` into an `ids` column without BOS or EOS ids, replacing any column of that name.

    Null or empty text yields no ids. Runtime is linear in text length, even without spaces. Rows are encoded
    independently, without a shuffle, so duplicate rows and empty DataFrames pass through.
    """
    can_split_on_spaces = not any(re.search("[^ ] ", piece) for piece in model.ids)

    def find_word_starts(data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return is_space & ~np.roll(is_space, 1) & can_split_on_spaces

    def make_encoder():
        cache = WordTokenCache(find_word_starts, PrefixTableEncoder(model).encode)
        return lambda texts: cache.encode(pc.replace_substring(texts, SPACE_MARK, " "))

    prefixed_text = F.when(text_or_empty() == "", "").otherwise(
        F.concat(F.lit(" "), "text")
    )
    return docs.withColumn(
        "ids", map_batches(docs.sparkSession, prefixed_text, "array<int>", make_encoder)
    )


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column, replacing any column of that name.

    Null or empty arrays decode to an empty string. Control, null and out-of-vocabulary ids are skipped.
    """

    def make_decoder():
        id_to_bytes = [*model.surfaces, b""]
        sentinel_id = len(model.surfaces)
        surfaces = pa.array(id_to_bytes, pa.binary())
        word_start_ids = {
            piece_id for piece, piece_id in model.ids.items() if piece.startswith(" ")
        }

        def decode(id_lists: pa.Array) -> list[str]:
            offsets = np.append(
                0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
            )
            ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
            ids = np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
            row_bytes = pc.binary_join(
                pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), surfaces.take(ids)
                ),
                b"",
            )
            texts = []
            for data, start, end in zip(row_bytes.to_pylist(), offsets, offsets[1:]):
                first_id = next(
                    (piece_id for piece_id in ids[start:end] if id_to_bytes[piece_id]),
                    sentinel_id,
                )
                texts.append(
                    _decode_utf8_lossy(data[1:] if first_id in word_start_ids else data)
                )
            return texts

        return decode

    return encoded.withColumn(
        "decoded",
        map_batches(encoded.sparkSession, F.col("ids"), "string", make_decoder),
    )
