import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from topicloom.llm.arrays import distinct_rows, pack_columns, unpack_columns
from topicloom.llm.tasks import rebatch_by_bytes
from topicloom.llm.words import dictionary_encode_words, plain_words, spaced_words

TEXTS = st.lists(st.text("aAé東1 \t\n\x0b.—\0", max_size=30), min_size=1, max_size=6)
NUMBERS = st.sampled_from([0, 1, 2, 255, 256, 2**24, 2**40])


@given(TEXTS)
@settings(deadline=None)
def test_hashes_match_iff_lowercased_words_match(texts):
    for tokenize, pattern in (
        (spaced_words, r"[^ \t-\r]+"),
        (plain_words, r"[aAé東1]+"),
    ):
        words, hash_word_pairs = tokenize(pa.array(["dropped", *texts])[1:]), set()
        for i, text in enumerate(texts):
            matches = list(re.finditer(pattern, text))
            assert list(zip(*words.character_spans(i))) == [
                match.span() for match in matches
            ]
            hash_word_pairs |= set(
                zip(words.of(i), [match[0].lower() for match in matches], strict=True)
            )
        assert (
            len(hash_word_pairs)
            == len(dict(hash_word_pairs))
            == len({word for _, word in hash_word_pairs})
        )


def test_hash_depends_on_every_byte_of_long_word():
    texts = ["a" * offset + "b" + "a" * (39 - offset) for offset in range(40)]
    assert len(set(spaced_words(pa.array(texts)).hashes)) == 40


@given(TEXTS)
@settings(deadline=None)
def test_dictionary_encoding_round_trips(texts):
    dictionary, indices, offsets = dictionary_encode_words(pa.array(texts))
    decoded = [
        dictionary.take(indices[start:end]).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert decoded == [re.findall(r"[^ \t-\r]+", text) for text in texts]


@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS)))
@settings(deadline=None)
def test_packed_columns_round_trip_and_distinct_rows_are_sorted(rows):
    columns = unpack_columns(pack_columns(*np.array(rows, np.int64).reshape(-1, 3).T))
    distinct, inverse_indices = distinct_rows(columns)
    assert list(zip(*distinct)) == sorted(set(rows))
    assert list(zip(*(column[inverse_indices] for column in distinct))) == rows


def test_rebatch_preserves_rows_and_bounds_batch_size():
    texts = ["x" * size for size in [0, 0, 30, 500, 10, 10, 0, 90, 90, 90]]
    input_batch = pa.record_batch({"text": texts})
    text_batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes([input_batch[:0], input_batch], 100)
    ]
    assert sum(text_batches, []) == texts
    assert all(sum(map(len, batch[1:])) <= 100 for batch in text_batches)
