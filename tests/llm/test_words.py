"""Tests for NumPy-based tokenization and word hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.llm import batches
from postflow.llm.words import TokenizedTexts, window_hashes
from tests.llm.texts import windows, split_words

texts = st.lists(st.text("ab\x00é \n\x0b\x1c", max_size=60), min_size=1, max_size=5)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=texts, length=st.integers(1, 7))
def test_window_hashes_are_equal_iff_words_are_equal(texts, length):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    hashes = window_hashes(tokenized.hashes(), length)[tokenized.window_starts(length)]
    expected = [
        window for text in texts for window in windows(split_words(text), length)
    ]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = [b"a" * i + b"b" + b"a" * (40 - i) for i in range(41)]
    variants += [
        b"a" * length + suffix for length in range(1, 20) for suffix in (b"", b"\x00")
    ]
    assert len(
        {*TokenizedTexts(variants).hashes(0), *TokenizedTexts(variants).hashes(1)}
    ) == 2 * len(variants)


def test_iter_slices_preserves_values_and_order():
    values = ["abc", None, "", "a" * 20, "b", "cd", "efg"]
    chunks = [
        chunk.to_pylist()
        for chunk in batches.iter_slices(pa.array(values), slice_bytes=4)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == values
