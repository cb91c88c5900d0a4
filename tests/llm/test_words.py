import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import words as words_module
from adtally.llm.words import TokenizedTexts, iter_chunk_slices

TEXTS = st.lists(
    st.none() | st.text("ab é\u00a0\x00\x1c\x85\t\n\v\f\r", max_size=30), max_size=8
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_tokenizes_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(pa.array(["left out", *texts], pa.string())[1:])
    expected = [
        " ".join(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts
    ]
    assert (
        tokenized.joined(tokenized.offsets[:-1], tokenized.counts).to_pylist()
        == expected
    )


@given(TEXTS)
@settings(database=None, deadline=None)
def test_chunks_cover_every_text_exactly_once(texts):
    array = pa.array(texts, pa.string())
    assert [
        text
        for chunk_slice in iter_chunk_slices(array, 50)
        for text in texts[chunk_slice]
    ] == texts


def test_distinct_ngrams_get_distinct_ids_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        words_module, "scrambled", lambda values: np.zeros(len(values), np.uint64)
    )
    tokenized = TokenizedTexts.of(pa.array(["a b a b c", "b c"]))
    ab, ba, ab_again, bc, bc_again = tokenized.number_windows(
        tokenized.windows(2)[1], 2
    )
    assert ab == ab_again and bc == bc_again and len({ab, ba, bc}) == 3
