"""Byte-level BPE tokenization using a lookup table of distinct words.

A corpus has far fewer distinct words than total words, so each distinct word is tokenized only
once. Common words are resolved with a map-side join against a size-bounded broadcast. Only rare
words, which cannot cause key skew, go through a shuffle join and are merged back by position.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    isnotnull,
    lit,
    log2,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from farelake.llm.arrays import (
    binary_array,
    to_byte_buffers,
    list_array,
    list_offsets,
    pack_varints,
    offsets_to_row_indices,
    struct_array,
    unpack_varints,
)
from farelake.llm.tasks import (
    CHUNK_BYTES,
    broadcast,
    chunked_udf,
    early_shuffle_cleanup,
    map_batches,
)
from farelake.llm.words import Words, classify_bytes, count_words
from farelake.scratch import materialize

COMMON_WORDS_MAX_BYTES = 20 * 2**20

_DRAFT_CHUNK_BYTES = 2**18

_UNSURE, _SPACE, _LETTER, _DIGIT, _MARK, _WIDE = range(6)
# UTF-8 lead bytes of non-ASCII whitespace characters, mapped to their sequence lengths.
_MULTIBYTE_SPACE_LENGTHS = {0xC2: 2, 0xE1: 3, 0xE2: 3, 0xE3: 3}


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 0x7F:
        return _WIDE
    if character in " \t\n\v\f\r":
        return _SPACE
    if character.isalnum():
        return _LETTER if character.isalpha() else _DIGIT
    return _MARK if character.isprintable() and character != "'" else _UNSURE


def _is_safe_boundary(before: int, after: int) -> bool:
    """Return whether the byte-level pre-tokenizer always splits between these two byte classes."""
    if after == _SPACE:
        return before not in (_SPACE, _UNSURE)
    return before != after and {before, after} <= {_LETTER, _DIGIT, _MARK}


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_SAFE_BOUNDARY_TABLE = bytes(
    _is_safe_boundary(*divmod(pair, 16)) for pair in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer definition in the `tokenizers` library's JSON format."""

    definition: str
    special_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file. Raise ValueError if it can't encode words independently."""
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        pre_tokenizer = definition["pre_tokenizer"] or {}
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or model.get("dropout")
            or definition["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        definition_json = json.dumps(definition | {"truncation": None, "padding": None})
        return cls(definition_json, tuple(token["content"] for token in added_tokens))

    def tokenizer(self) -> Tokenizer:
        """Build the `Tokenizer`, which uses many times more memory than its JSON definition."""
        return Tokenizer.from_str(self.definition)

    def pieces(self) -> pa.RecordBatch:
        """Return a record batch mapping each token `id` to its raw bytes (`piece`)."""
        # Byte-level vocabularies map these bytes to themselves and the rest to U+0100 and up.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), start=256)
        )
        definition = json.loads(self.definition)
        vocab_items = definition["model"]["vocab"].items()
        added_pieces = {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        pieces = added_pieces | {
            token_id: token_text.translate(codepoint_to_byte).encode("latin-1")
            for token_text, token_id in vocab_items
            if token_id not in added_pieces
        }
        ids = pa.array(list(pieces), pa.int32())
        return pa.record_batch({"id": ids, "piece": list(pieces.values())})


def _pre_tokenize(texts: pa.Array, special_tokens: tuple[str, ...]) -> Words:
    """Split texts into words, only at boundaries that no token can span in any Unicode version."""
    data, text_offsets = to_byte_buffers(texts)
    classes = classify_bytes(data, _BYTE_CLASSES).copy()
    for lead_byte, length in _MULTIBYTE_SPACE_LENGTHS.items():
        classes.put(
            np.flatnonzero(data == lead_byte) + length - 1, _UNSURE, mode="clip"
        )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classify_bytes(
        classes[:-1] * np.uint8(16) + classes[1:], _SAFE_BOUNDARY_TABLE
    )
    for token in special_tokens:
        pattern = re.compile(re.escape(token.encode()))
        start = 0
        while match := pattern.search(data.data, start):
            start = match.start() + 1
            is_boundary[start : match.end()] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(data, text_offsets, boundaries[:-1], boundaries[1:])


def build_word_table(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` with its `count` and its varint-encoded token `ids`."""
    tokenizer = broadcast(vocabulary, Vocabulary.tokenizer)
    special_tokens = vocabulary.special_tokens

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode_word = tokenizer.value.encode
        for batch in batches:
            words = batch["word"].to_numpy(zero_copy_only=False)
            ids = [encode_word(word, add_special_tokens=False).ids for word in words]
            ids = pa.array(ids, pa.list_(pa.int32()))
            packed = pack_varints(ids.flatten().to_numpy(), list_offsets(ids))
            yield {"word": batch["word"], "count": batch["count"], "ids": packed}

    word_counts_df = count_words(
        documents, lambda texts: _pre_tokenize(texts, special_tokens)
    )
    return map_batches(
        word_counts_df, tokenize_batches, "word string, count long, ids binary"
    )


def _common_word_min_count(words_df: DataFrame, max_bytes: int) -> int:
    """Estimate the lowest count such that all words at least that frequent fit in `max_bytes`."""
    row_bytes = octet_length("word") + octet_length("ids") + 8
    buckets_df = words_df.groupBy(floor(8 * log2("count"))).agg(
        F.max("count"), F.sum(row_bytes)
    )
    for _, max_count, bucket_bytes in sorted(buckets_df.collect(), reverse=True):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return max_count + 1
    return 1


def _row_key_columns(documents: DataFrame) -> dict[str, Column]:
    """Build the join key columns that distinguish rows with different texts.

    `check` is 0 if and only if `doc_id` is null. It is shuffled with every rare word, so it holds a
    checksum of the text only when the input has duplicate IDs.
    """
    duplicate_ids_df = documents.groupBy("doc_id").count().filter(col("count") > 1)
    checksum = lit(1) if duplicate_ids_df.isEmpty() else F.hash("text").bitwiseOR(1)
    return {
        "row_id": coalesce("doc_id", xxhash64("text")),
        "check": when(isnotnull("doc_id"), checksum).otherwise(0),
    }


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_bytes: int = COMMON_WORDS_MAX_BYTES,
) -> DataFrame:
    """Tokenize each row's full `text` and return its `doc_id` and token `ids`.

    `packed_ids` holds the same IDs as little-endian 32-bit integers, the format used by training
    data loaders. No special tokens are added, but any that appear literally in a text are encoded
    as their IDs. Null text is treated as empty and yields no tokens. Every input row produces one
    output row, even if its ID is null or duplicated. `max_broadcast_bytes` limits the broadcast
    part of the word table and does not affect the result.
    """
    special_tokens = vocabulary.special_tokens
    with early_shuffle_cleanup(documents.sparkSession):
        words_df = materialize(build_word_table(documents, vocabulary))
    is_common = col("count") >= _common_word_min_count(words_df, max_broadcast_bytes)
    common_table = (
        words_df.filter(is_common).toArrow().sort_by([("count", "descending")])
    )
    common_words = broadcast(common_table["word"].combine_chunks())
    common_ids = broadcast(common_table["ids"].combine_chunks())

    def encode_word_ranks(texts: pa.Array) -> pa.Array:
        """Return each text's varint-encoded word ranks (0 if rare), followed by its rare words."""
        words = _pre_tokenize(texts, special_tokens)
        # Build the hash table from the chunk's words, which are the smaller side of the join.
        indices = pc.index_in(common_words.value, words.distinct)
        ranks = np.zeros(len(words.distinct), np.int32)
        ranks[indices.drop_null().to_numpy()] = (
            pc.indices_nonzero(indices.is_valid()).to_numpy() + 1
        )
        ranks = ranks[words.codes]
        rare_positions = np.flatnonzero(ranks == 0)
        rare_words = words.distinct.view(pa.binary()).take(words.codes[rare_positions])
        parts = pa.concat_arrays([pack_varints(ranks, words.offsets), rare_words])
        rare_offsets = np.searchsorted(rare_positions, words.offsets)
        order = np.argsort(
            np.append(np.arange(len(texts)), offsets_to_row_indices(rare_offsets)),
            kind="stable",
        )
        return list_array(
            parts.take(order), rare_offsets + np.arange(len(rare_offsets))
        )

    def merge_token_ids(packed_ranks: pa.Array, rare_ids: pa.Array) -> pa.Array:
        ranks, word_offsets = unpack_varints(packed_ranks)
        is_rare = ranks == 0
        matched_ids = common_ids.value.take(ranks[~is_rare] - 1)
        indices = (
            np.where(
                is_rare, len(matched_ids) + np.cumsum(is_rare), np.cumsum(~is_rare)
            )
            - 1
        )
        ids_per_word = pa.concat_arrays(
            [matched_ids, rare_ids.flatten().cast(matched_ids.type)]
        ).take(indices)
        ids, id_offsets = unpack_varints(ids_per_word)
        ids = ids.astype("<i4")
        offsets = id_offsets[word_offsets]
        return struct_array(
            ids=list_array(ids, offsets), packed_ids=binary_array(ids, offsets)
        )

    join_keys = _row_key_columns(documents)
    parts = chunked_udf(encode_word_ranks, "array<binary>", 2 * CHUNK_BYTES)(
        "text"
    ).alias("parts")
    # Both uses of `ranks_df` read the same columns, so Spark computes and shuffles it only once.
    ranks_df = (
        documents.withColumns(join_keys)
        .select(*join_keys, parts)
        .repartition(*join_keys)
    )
    rare_ids_df = (
        ranks_df.select(
            *join_keys,
            posexplode(F.slice("parts", 2, size("parts"))).alias("gap", "word"),
        )
        .withColumn("word", col("word").cast("string"))
        .join(words_df.filter(~is_common).select("word", "ids"), "word")
        .repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(sort_array(collect_set(struct("gap", "ids")))["ids"].alias("fills"))
    )
    merge_udf = chunked_udf(
        merge_token_ids, "ids array<int>, packed_ids binary", _DRAFT_CHUNK_BYTES
    )
    encoded_df = ranks_df.join(
        rare_ids_df.hint("shuffle_hash"), list(join_keys), "left"
    ).select(
        when(col("check") != 0, col("row_id")).alias("doc_id"),
        merge_udf(col("parts")[0], "fills").alias("tokens"),
    )
    return encoded_df.select("doc_id", "tokens.*")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and add or overwrite the `text` column.

    This is a broadcast hash join of the token IDs with the vocabulary's pieces. It operates on
    whole arrays, which preserves token order and avoids exploding to one row per token. Null or
    unknown IDs are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    pieces = broadcast(vocabulary.pieces())

    def decode_ids(ids: pa.Array) -> pa.Array:
        piece_indices = pc.index_in(ids.flatten(), pieces.value["id"])
        data, offsets = to_byte_buffers(pieces.value["piece"].take(piece_indices))
        texts = binary_array(data, offsets[list_offsets(ids)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return encoded_df.withColumn("text", chunked_udf(decode_ids, "string")("ids"))
