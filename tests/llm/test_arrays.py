"""Test the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.arrays import counts_to_offsets, pack_varints, unpack_varints
from farelake.llm.components import min_component_ids
from farelake.llm.tasks import chunks, rebatch_by_key
from farelake.llm.words import mask_from_spans, mask_to_spans, split_words, remove_words

NO_DEADLINE = settings(deadline=None, database=None)


@NO_DEADLINE
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=5), max_size=5))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = counts_to_offsets(list(map(len, rows)))
    unpacked, unpacked_offsets = unpack_varints(pack_varints(values, offsets))
    assert (
        unpacked.tolist() == values.tolist()
        and unpacked_offsets.tolist() == offsets.tolist()
    )


@NO_DEADLINE
@given(st.lists(st.none() | st.text("aé \n\u00a0", max_size=12), max_size=6))
def test_split_mask_and_remove_words_respect_text_boundaries(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    words = split_words(array)
    expected = [(text or "").encode().split() for text in texts]
    word_bytes = [
        word.encode() for word in words.distinct.take(words.codes).to_pylist()
    ]
    assert [
        word_bytes[a:b] for a, b in zip(words.offsets, words.offsets[1:])
    ] == expected

    mask = np.array([word.startswith(b"a") for word in word_bytes], bool)
    assert mask_from_spans(words, mask_to_spans(words, mask)).tolist() == mask.tolist()
    for text, text_words, filtered_text in zip(
        texts, expected, remove_words(array, words, mask).to_pylist()
    ):
        assert (filtered_text is None) == (text is None)
        assert (filtered_text or "").encode().split() == [
            w for w in text_words if not w.startswith(b"a")
        ]


@NO_DEADLINE
@given(st.lists(st.tuples(st.integers(0, 60), st.text("a\0", min_size=1, max_size=2))))
def test_word_hashes_match_iff_words_are_equal(word_specs):
    words = ["a" * length + suffix for length, suffix in 2 * word_specs]
    hashes = split_words(pa.array([" ".join(words)])).hashes()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_chunks_bound_size_without_splitting_texts():
    texts = pa.array(["abc", None, "d" * 25, "e", "fg", "h" * 9])
    assert [(chunk.start, chunk.stop) for chunk in chunks(texts, 10)] == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]


def test_rebatch_by_key_does_not_split_groups_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3, 4])]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2, 2, 3], [4]]


def test_connected_components_are_labelled_with_min_id():
    ids = np.array([9, 4, 7, -2, 5, 1])
    edges = np.array([[0, 4, 2], [4, 2, 3]])
    assert min_component_ids(ids, *edges).tolist() == [-2, 4, -2, -2, -2, 1]
