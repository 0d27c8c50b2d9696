"""Streaming parser that reads nested JSON objects in document order, with memory use independent of document size."""

import io
import json
import re
from collections.abc import Iterator
from typing import BinaryIO

_TOKEN = re.compile(r'(?s)"(?:[^"\\]++|\\.?)*+"?|[{}:,]|[^\s{}:,"]+')
_READ_CHARACTERS = 1 << 18

Scalar = str | int | float | bool | None


def _tokens(file: BinaryIO) -> Iterator[str]:
    """Yield JSON tokens. The last token of a chunk may be incomplete, so it is carried over to the next chunk."""
    reader = io.TextIOWrapper(file, encoding="utf-8", newline="")
    remainder = ""
    while chunk := reader.read(_READ_CHARACTERS):
        buffer = remainder + chunk
        *complete_tokens, last_token = _TOKEN.findall(buffer) or [""]
        remainder = buffer[buffer.rindex(last_token) :]
        yield from complete_tokens
    yield from _TOKEN.findall(remainder)


class JsonObjectReader:
    """Pull parser for JSON objects and scalars. Raises ValueError on any other content or on truncated input."""

    def __init__(self, file: BinaryIO):
        self._tokens = _tokens(file)

    def _expect(self, *allowed: str) -> str:
        token = next(self._tokens, "")
        if token not in allowed:
            raise ValueError(f"Expected one of {allowed} but found {token[:40]!r}.")
        return token

    def keys(self) -> Iterator[str]:
        """Yield the keys of the object at the cursor. The caller must consume each value before the next key."""
        self._expect("{")
        token = next(self._tokens, "")
        if token == "}":
            return
        while token.startswith('"'):
            self._expect(":")
            yield json.loads(token)
            if self._expect(",", "}") == "}":
                return
            token = next(self._tokens, "")
        raise ValueError(f"Expected a key but found {token[:40]!r}.")

    def scalar(self) -> Scalar:
        return json.loads(next(self._tokens, ""))

    def finish(self) -> None:
        self._expect("")
