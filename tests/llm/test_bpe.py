"""Test BPE encoding and decoding against the `tokenizers` library run on whole texts."""

import os
import struct
from random import Random

import pytest
from tokenizers import Tokenizer

from farelake.llm import bpe
from farelake.llm.inputs import load_vocabulary
from tests.comparing import sorted_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

_FRAGMENTS = [
    *"ab Z 7 42 ' 's 'll 're . ! <| |> <|endoftext|> é — ² 漢 🙂 \U0001e4d0 \u0301".split(),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x00",
    ],
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.mark.parametrize("common_bytes", [0, 4000, bpe.COMMON_WORDS_MAX_BYTES])
def test_encode_and_decode_match_tokenizers_for_any_broadcast_size(
    spark, vocabulary, common_bytes
):
    rng = Random(1)
    texts = ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(40))) for _ in range(500)]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, "<|endof", "text|>", generate_text(rng, 20_000)]
        )
    )
    rows += [
        rows[9],
        (9, "another text with a taken id"),
        (None, "no id"),
        (None, "none either"),
    ]

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, struct.pack(f"<{len(ids)}I", *ids), text or ""))
    round_trip_df = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary, common_bytes), vocabulary
    )
    assert sorted_rows(round_trip_df) == sorted_rows(expected)
    assert (
        common_bytes == bpe.COMMON_WORDS_MAX_BYTES
        or "ReusedExchange" in get_physical_plan(round_trip_df)
    )


def test_decode_matches_tokenizers_on_invalid_utf8_and_unknown_ids(spark, vocabulary):
    rng = Random(2)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 99999], k=6) for _ in range(300)
    ]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    rows = [(ids, "stale") for ids in [*id_sequences, None, [None, 0]]]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "ids array<int>, text string"), vocabulary
    )
    assert [row.text for row in decoded_df.collect()] == [*expected, "", "!"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
