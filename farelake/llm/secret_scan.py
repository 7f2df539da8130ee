"""Detect and redact credentials in documents.

Three fixed patterns match assignments, access keys and long hexadecimal strings. In addition, any
value in a credential-like context is scored by its guess cost, which distinguishes passwords from
ordinary words and weak passwords from strong ones.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import batched, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, length, struct, xxhash64

from farelake.llm.guess_cost import (
    COMMON_PASSWORDS,
    min_cost_segmentation,
    candidate_words,
)
from farelake.llm.tasks import (
    broadcast,
    chunked_udf,
    early_shuffle_cleanup,
    map_chunks,
    with_text,
)
from farelake.llm.words import ALPHABETIC, split_words, count_words
from farelake.operators.ordering import add_row_numbers
from farelake.operators.skew import join_skewed
from farelake.scratch import materialize

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "weak", "strong")
REDACTION_MARKER = "[REDACTED]"

# Log guess count thresholds for treating a value in prose as a secret, and a secret as strong.
_SECRET_COST, _STRONG_COST = 6, 10
# Longer values are scored in pieces of this size to keep the segmentation tables small.
_PIECE_CHARS = 1024
_LOOKUPS_PER_BATCH = 65_536

_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII
_ASSIGN_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    _IGNORE_CASE_FLAGS,
)
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

_SECRET_KEYWORDS = (
    "pass(?:word|wd|phrase|code|wort)|kennwort|contraseña|mot de passe|pwd|secret|token"
    "|(?:api|access|private)[_-]?key"
)
_VALUE_PATTERN = r"""(?:"([^"\n]{4,})"|'([^'\n]{4,})'|([^\s"',;]{3,}[^\s"',;.)]))"""
# Declared secrets are identified by syntax; implied secrets are only suggested by nearby prose.
_DECLARED_SECRET_PATTERN = re.compile(
    rf"""(?<![a-z])(?:{_SECRET_KEYWORDS})["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE_PATTERN}"""
    r"|://[^\s:/@]++:([^\s/@]{4,}+)@",
    _IGNORE_CASE_FLAGS,
)
_IMPLIED_SECRET_PATTERN = re.compile(
    rf"(?<![a-z])(?:(?:{_SECRET_KEYWORDS}) (?:is|was|ist|est|es):?|--(?:{_SECRET_KEYWORDS})|bearer) ++{_VALUE_PATTERN}",
    _IGNORE_CASE_FLAGS,
)
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[A-Z_]+|[$%#]?[{<(\[].*|[*xX.]+|(?i:null|none|true|false)"
)
# Every possible match contains this pattern, and Arrow searches for it much faster than Python.
_PREFILTER_PATTERN = f"(?i:{_SECRET_KEYWORDS}|bearer)|AKIA|[0-9a-f]{{32}}|://[^ /@]+:"

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, cost: double>>"


def build_word_ranks(documents: DataFrame) -> DataFrame:
    """Build an attack dictionary of common passwords and all corpus words of 3 to 20 letters.

    Returns `word` and `rank`. Each source is ranked from 1, most frequent first, and a word that
    appears in both keeps the lower rank.
    """
    spark = documents.sparkSession
    counts = count_words(
        documents, lambda texts: split_words(pc.utf8_lower(texts), ALPHABETIC)
    )
    counts = counts.filter(length("word").between(3, 20))
    with early_shuffle_cleanup(spark):
        words = counts.select("word", (-col("count")).alias("rarity"))
        ranked = add_row_numbers(words, ["rarity", "word"], "rank").drop("rarity")
    passwords = pa.table(
        {"word": COMMON_PASSWORDS, "rank": range(1, len(COMMON_PASSWORDS) + 1)}
    )
    combined = ranked.unionByName(spark.createDataFrame(passwords))
    return combined.groupBy("word").agg(F.min("rank").alias("rank"))


def _find_pattern_spans(text: str) -> Iterator[tuple]:
    for match in _ASSIGN_PATTERN.finditer(text):
        if len(match[2]) >= 8:
            yield "assign", *match.span(), None
    for kind, pattern in _TOKEN_PATTERNS.items():
        for match in pattern.finditer(text):
            yield kind, *match.span(), None


def _find_candidate_values(text: str) -> Iterator[tuple[re.Match, str]]:
    for match in chain(
        _DECLARED_SECRET_PATTERN.finditer(text), _IMPLIED_SECRET_PATTERN.finditer(text)
    ):
        value = match[match.lastindex]
        if not _PLACEHOLDER_PATTERN.fullmatch(value):
            yield match, value


def _score_candidate_spans(text: str, ranks: Mapping[str, int]) -> Iterator[tuple]:
    for match, value in _find_candidate_values(text):
        pieces = (
            value[i : i + _PIECE_CHARS] for i in range(0, len(value), _PIECE_CHARS)
        )
        cost, segments = min_cost_segmentation(next(pieces), ranks)
        cost += sum(min_cost_segmentation(piece, ranks)[0] for piece in pieces)
        has_plain_case = value[1:].islower() or value.istitle() or value.isupper()
        is_plain_text = (
            has_plain_case and value.replace("-", "").replace(" ", "").isalpha()
        )
        is_keyboard_walk = [segment.kind for segment in segments] == ["walk"]
        is_password_like = not is_plain_text and (
            len(segments) > 1 or cost >= _SECRET_COST
        )
        if match.re is _DECLARED_SECRET_PATTERN or is_keyboard_walk or is_password_like:
            kind = "strong" if cost >= _STRONG_COST else "weak"
            yield kind, *match.span(match.lastindex), round(cost, 3)


def _prefilter_rows(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist()


def _scan_texts(
    texts: pa.Array, ranks: Mapping[str, int]
) -> Iterator[tuple[int, str, list[tuple]]]:
    """Yield the row index, text and sorted spans of each text that passes the prefilter."""
    for row in _prefilter_rows(texts):
        text = texts[row].as_py()
        spans = {*_find_pattern_spans(text), *_score_candidate_spans(text, ranks)}
        yield row, text, sorted(
            spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2])
        )


def _find_spans(texts: pa.Array, ranks: Mapping[str, int]) -> pa.Array:
    spans_by_row = [[]] * len(texts)
    for row, _, spans in _scan_texts(texts, ranks):
        spans_by_row[row] = [
            dict(zip(("kind", "start", "end", "cost"), span)) for span in spans
        ]
    return pa.array(spans_by_row)


def _redact_texts(texts: pa.Array, ranks: Mapping[str, int]) -> pa.Array:
    redacted = texts.to_pylist()
    for row, text, spans in _scan_texts(texts, ranks):
        parts, cursor = [], 0
        for _, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], REDACTION_MARKER]
            cursor = max(cursor, end)
        redacted[row] = "".join([*parts, text[cursor:]])
    return pa.array(redacted, pa.string())


def _extract_lookup_words(chunk: pa.RecordBatch) -> Iterator[dict]:
    """Yield the words in each text's candidate values that could appear in `build_word_ranks`."""
    texts = chunk["text"]
    hashes = chunk["_text_hash"].to_pylist()
    lookups = (
        (hashes[row], word)
        for row in _prefilter_rows(texts)
        for _, value in _find_candidate_values(texts[row].as_py())
        for word, *_ in candidate_words(value)
        if all(word.encode().translate(ALPHABETIC)) or word in COMMON_PASSWORDS
    )
    for batch in batched(lookups, _LOOKUPS_PER_BATCH):
        yield dict(zip(["_text_hash", "word"], zip(*dict.fromkeys(batch))))


def _with_dictionary_entries(documents: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the dictionary `_entries` each text needs, so no task loads the full dictionary."""
    keyed = documents.withColumn("_text_hash", xxhash64("text"))
    with early_shuffle_cleanup(documents.sparkSession):
        texts = keyed.select("_text_hash", "text")
        lookups = materialize(
            map_chunks(texts, _extract_lookup_words, "_text_hash long, word string")
        )
        ranks_by_text = join_skewed(lookups, ranks, ["word"], "_text_hash").groupBy(
            "_text_hash"
        )
        entries = ranks_by_text.agg(
            collect_set(struct("word", "rank")).alias("_entries")
        )
        return join_skewed(keyed, entries, ["_text_hash"], "doc_id", "left").drop(
            "_text_hash"
        )


def _apply_with_ranks(
    documents: DataFrame, func, return_type: str, ranks: DataFrame | Mapping[str, int]
) -> DataFrame:
    """Add a `_result` column by applying `func` to the texts and their word ranks."""
    if isinstance(ranks, Mapping):
        broadcast_ranks = broadcast(ranks)
        udf = chunked_udf(lambda texts: func(texts, broadcast_ranks.value), return_type)
        return documents.withColumn("_result", udf("text"))

    def apply_with_entries(texts: pa.Array, entries: pa.Array) -> pa.Array:
        fields = (field.to_pylist() for field in entries.flatten().flatten())
        return func(texts, dict(zip(*fields)))

    result = chunked_udf(apply_with_entries, return_type)("text", "_entries")
    return (
        _with_dictionary_entries(documents, ranks)
        .withColumn("_result", result)
        .drop("_entries")
    )


def find_secrets(
    documents: DataFrame, ranks: DataFrame | Mapping[str, int]
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start and then in `KINDS` order.

    Each span has a `kind`, a `start` and an exclusive `end`, measured in code points. Fixed-pattern
    spans cover the whole match. `weak` and `strong` spans cover only the value and include its
    `cost` (log guess count). Spans of different kinds may overlap. A null text has no spans.
    `ranks` is the output of `build_word_ranks`, or a mapping small enough to broadcast.
    """
    scanned = _apply_with_ranks(documents, _find_spans, _SPANS_SCHEMA, ranks)
    return scanned.select("doc_id", col("_result").alias("spans"))


def redact(documents: DataFrame, ranks: DataFrame | Mapping[str, int]) -> DataFrame:
    """Replace each run of overlapping secret spans with `REDACTION_MARKER`. Nulls stay null."""
    redacted = _apply_with_ranks(documents, _redact_texts, "string", ranks)
    return with_text(redacted, col("_result")).drop("_result")
