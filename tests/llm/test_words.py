import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.batches import slice_by_size
from millrace.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, TokenizedTexts


@pytest.mark.parametrize(
    ("separators", "pattern"),
    [
        (WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
        (NON_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "non-alphanumeric"],
)
@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ9 _\t\n\x00\x1c\xa0É😀", max_size=12), max_size=6)
)
def test_tokens_match_regex_reference(separators, pattern, texts):
    tokenized = TokenizedTexts.split(
        pa.array(["skipped", *texts], pa.string())[1:], separators
    )
    tokens = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    actual = [tokens[start:end] for start, end in pairwise(tokenized.offsets)]
    assert actual == [
        re.findall(pattern, (text or "").encode().lower().decode()) for text in texts
    ]


def test_slices_respect_size_limit_unless_single_element_exceeds_it():
    slices = list(slice_by_size(np.array([4, 6, 30, 0, 5, 5, 1]), 10))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]
