"""Compare the vectorised tokenizer with a reference implementation on generated texts."""

from collections import Counter
from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.functions.arrow_text import TextBatch

CHARACTERS = "abZ  _1,\n\x00éÑßİΣЖ語😀\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\N{SUPERSCRIPT TWO}"
TEXTS = st.lists(st.none() | st.text(CHARACTERS, max_size=25), max_size=12)


def tokenize_reference(text):
    return [
        "".join(run)
        for is_letter, run in groupby((text or "").lower(), str.isalpha)
        if is_letter
    ]


@settings(max_examples=500, database=None, deadline=None, derandomize=True)
@given(TEXTS, st.integers(0, 3), st.sampled_from([pa.string(), pa.large_string()]))
def test_find_returns_every_token_with_its_row_index(texts, offset, arrow_type):
    expected = Counter(
        (row_index, word)
        for row_index, text in enumerate(texts[offset:])
        for word in tokenize_reference(text)
    )
    terms = sorted(
        {word for text in texts for word in tokenize_reference(text)}
        | {"", "a b", "a,"}
    )
    row_indices, term_indices = TextBatch(pa.array(texts, arrow_type)[offset:]).find(
        pa.array(terms, pa.string())
    )
    assert (
        Counter(
            (row_index, terms[term_index])
            for row_index, term_index in zip(row_indices, term_indices)
        )
        == expected
    )
