"""Tokenizing many texts with a byte-level BPE tokenizer, to the same ids as the tokenizers library gives."""

import json
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tallyhouse.llm.batches import WordTokenCache

# How every byte-level tokenizer splits a text before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Up to 64 Latin, Greek, Cyrillic or common punctuation characters, on whose classes all regex engines agree.
_PLAIN_WORD = r"[\x00-ԯ‐-‧]{1,64}"
# The last byte but one of every white-space character beyond ASCII, in UTF-8.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Marks spaces that follow anything but white space. A byte-level tokenizer always starts afresh there."""
    starts = data == ord(" ")
    starts[1:] &= data[:-1] > ord(" ")
    for byte in _WIDE_SPACE_BYTES:
        starts[2:] &= data[:-2] != byte
    return starts


def _ids_by_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A vocabulary spells a visible byte as itself, and the others as the characters from U+0100 on."""
    invisible = (
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    )
    stand_ins = dict(enumerate(invisible, 0x100))
    return {
        token.translate(stand_ins).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }


class BytePairTokenizer:
    """A tokenizer file that can be sent to tasks.

    Nearly all time goes into words that a task sees for the first time. Plain ones are merged by tiktoken over the
    same vocabulary, which is four times as fast, and all others by the tokenizer itself.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        settings = json.loads(self._definition)
        vocabulary = settings["model"]["vocab"]
        splitter = settings["pre_tokenizer"] or {}
        splits_as_usual = splitter.get("type") == "ByteLevel" and splitter.get(
            "use_regex", True
        )
        if (
            settings["normalizer"]
            or not splits_as_usual
            or splitter["add_prefix_space"]
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves texts as they are."
            )
        merged = [
            "".join(pair).replace(" ", "") for pair in settings["model"]["merges"]
        ]
        if any(
            vocabulary[earlier] >= vocabulary[later]
            for earlier, later in pairwise(merged)
        ):
            raise ValueError(f"The ids of {path} are not in the order of its merges.")
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.largest_id = max([*vocabulary.values(), *special.values()])
        self._ranks = _ids_by_bytes(
            {token: rank for token, rank in vocabulary.items() if token not in special}
        )
        self._plain = re.compile(
            "".join(f"(?!.*{re.escape(token)})" for token in special) + _PLAIN_WORD,
            re.DOTALL,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def memo(self) -> WordTokenCache:
        """An encoder of texts for one task."""
        quick = tiktoken.Encoding(
            "plain",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        is_plain = self._plain.fullmatch
        encode_plain = quick.encode_ordinary

        def encode_word(word: str) -> list[int]:
            return (
                encode_plain(word)
                if is_plain(word)
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )

        return WordTokenCache(_find_word_boundaries, encode_word)
