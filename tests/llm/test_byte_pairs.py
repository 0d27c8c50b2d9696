import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import batches
from tallyhouse.llm.byte_pairs import BytePairTokenizer
from tallyhouse.llm.inputs import BYTE_BPE_FILE, resolve_tokenizer_path

FRAGMENTS = (
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "a",
    "é",
    "7",
    "'s",
    "!",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))


def assert_same_token_ids(reference_tokenizer, texts: list[str]) -> None:
    cached_encoder = BytePairTokenizer(resolve_tokenizer_path(BYTE_BPE_FILE)).memo()
    for start in range(0, len(texts), 1000):
        expected = reference_tokenizer.encode_batch(
            texts[start : start + 1000], add_special_tokens=False
        )
        assert cached_encoder.encode(
            pa.array(texts)[start : start + 1000]
        ).to_pylist() == [encoding.ids for encoding in expected]


def test_matches_reference_for_characters_adjacent_to_letters_digits_and_spaces(
    library,
):
    assert_same_token_ids(
        library,
        [f"a{c}b 1{c}2 !{c}! {c}  {c} \n{c}{c}" for c in map(chr, range(0x3100))],
    )


def test_matches_reference_for_each_token_paired_with_random_token(library):
    rng = random.Random(0)
    token_ids = range(library.get_vocab_size())
    assert_same_token_ids(
        library,
        library.decode_batch(
            [[token_id, rng.choice(token_ids)] for token_id in token_ids]
        ),
    )


def test_matches_reference_for_whitespace_and_special_tokens_on_cache_overflow(
    library, monkeypatch
):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 50_000)
    rng = random.Random(0)
    assert_same_token_ids(
        library,
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(10_000)],
    )
