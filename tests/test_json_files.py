import io
import json
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.sources import json_files
from tallyhouse.sources.json_files import JsonObjectReader

TEXTS = st.text(' "\\{}:,\n\u2028a🌿', max_size=8)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS
)


def read(document: str) -> list:
    reader = JsonObjectReader(io.BytesIO(document.encode()))
    members = [
        (outer_key, [(inner_key, reader.scalar()) for inner_key in reader.keys()])
        for outer_key in reader.keys()
    ]
    reader.finish()
    return members


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.dictionaries(TEXTS, st.dictionaries(TEXTS, SCALARS, max_size=4), max_size=3),
    st.integers(1, 9),
)
def test_preserves_member_order_across_chunk_boundaries(data, chunk_size):
    with patch.object(json_files, "_READ_CHARACTERS", chunk_size):
        actual = read(
            json.dumps(data, ensure_ascii=False, indent=chunk_size % 3 or None)
        )
    assert actual == [(key, list(members.items())) for key, members in data.items()]


# These documents are intentionally invalid.
@pytest.mark.parametrize(
    "document",
    ["", '{"a":{"b":1}', '{"a":{"b":"c', '{"a":{"b":1,}}', '{"a":[]}', "{} {}"],
)
def test_rejects_invalid_document(document):
    with pytest.raises(ValueError):
        read(document)
