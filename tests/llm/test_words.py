from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.llm.words import Words


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "é", "film", "films", "x" * 50]))))
def test_shingle_hashes_are_equal_iff_words_are_equal(tokenized_docs):
    expected = [
        (
            [tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
            if words
            else []
        )
        for words in tokenized_docs
    ]
    hashes, offsets = Words(
        pa.array([" \n".join(words) for words in tokenized_docs], pa.string())
    ).shingles(3)
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = list(chain(*expected))
    hashes = hashes.tolist()
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))
