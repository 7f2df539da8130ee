"""Unsupervised quality filters implemented with Spark built-in functions only.

Two fixed rules reject texts that are too short or too repetitive. The remaining texts are compared
with their peer group, the documents of the same language and source. A text is rejected as an
outlier if its features have a large Mahalanobis distance under the group's robust centre and
covariance.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    inline_outer,
    least,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from farelake.llm import robust_scatter
from farelake.operators.skew import join_skewed
from farelake.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_REPEAT_WINDOW_WORDS = 5
# Feature expressions mapped to their minimum standard deviations. The additive constants smooth
# the noisy ratios of short texts towards those of ordinary prose.
_FEATURE_FLOORS = {
    "ln((word_chars + 110) / (n_words + 20))": 0.05,
    "sqrt(n_symbols / (word_chars + 100))": 0.02,
    "sqrt(n_capitals / (word_chars + 100))": 0.04,
    "sqrt(n_marks / (word_chars + 100))": 0.05,
    "sqrt(n_dup_lines / (n_lines + 2))": 0.12,
    "sqrt(n_repeat_words / (n_words + 20))": 0.12,
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, however often a lambda in `body` references it."""
    return transform(array(value), body)[0]


def _count_duplicates(items: Column) -> Column:
    return array_size(items) - array_size(array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word window that occurs more than once in the text."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = (
                get(sorted_entries, index + step)["window"] for step in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        non_overlapping_lengths = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(_REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(
            non_overlapping_lengths, lit(0), lambda acc, length: acc + length
        )

    def count_from_windows(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda window, index: struct(window.alias("window"), index.alias("start")),
        )
        # Most texts have no duplicate windows and can skip the sort.
        n_repeated = _let(
            _let(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(_count_duplicates(windows) > 0, n_repeated).otherwise(0)

    starts = sequence(lit(1), array_size(words) - (_REPEAT_WINDOW_WORDS - 1))
    windows = transform(
        starts,
        lambda start: concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW_WORDS)),
    )
    return when(
        array_size(words) > _REPEAT_WINDOW_WORDS, _let(windows, count_from_windows)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of `COUNT_COLUMNS`, `n_lines`, `n_capitals` and `n_marks`.

    `n_marks` counts digits and punctuation.
    """
    text = coalesce(text, lit(""))
    all_words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )

    def count_matching_chars(pattern: str) -> Column:
        return F.length(text) - F.length(regexp_replace(text, pattern, ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": array_size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": count_matching_chars(r"[#*$%&|<>]"),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": array_size(lines),
            "n_capitals": count_matching_chars(r"\p{Lu}"),
            "n_marks": count_matching_chars(r"[!-@]"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _assign_peer_groups(doc_stats: DataFrame, min_peers: int) -> DataFrame:
    """Map each `own` group to the first with enough peers: itself, its language or the corpus."""
    n_peers = count_if(~col("base_failed")).alias("n")
    group_sizes = materialize(doc_stats.groupBy("own", "wider").agg(n_peers))
    language_sizes = group_sizes.groupBy("wider").agg(F.sum("n").alias("n_wider"))
    peer_group = (
        when(col("n") >= min_peers, col("own"))
        .when(col("n_wider") >= min_peers, col("wider"))
        .when(group_sizes.agg(F.sum("n")).scalar() >= min_peers, _group_key())
    )
    return join_skewed(group_sizes, language_sizes, ["wider"], "own").select(
        "own", peer_group.alias("group")
    )


def _group_key(*columns: str) -> Column:
    """Serialize the given columns into a null-safe composite key."""
    values = array(*(col(name).cast("string") for name in columns))
    return to_json(values.cast("array<string>"))


def evaluate_quality(
    documents: DataFrame, max_distance: float = 7.0, min_peers: int = 50
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and peer `distance` for each row.

    `base_failed` marks texts with fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` of
    their words in repeated windows. These are rejected and excluded from peer groups. A language
    and source with fewer than `min_peers` peers falls back to the whole language, then to the
    corpus. If that is also too small, `distance` is null and only the fixed rules apply. Null text
    has no words, a null language or source is a distinct value, and duplicate rows each count.
    """
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    doc_counts = documents.select(
        "doc_id",
        _group_key("lang", "source").alias("own"),
        _group_key("lang").alias("wider"),
        inline_outer(array(text_statistics(col("text")))),
    )
    doc_stats = materialize(doc_counts).withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
            "x": array(*map(expr, _FEATURE_FLOORS)),
            "spread_by": xxhash64("doc_id", "word_chars"),
        }
    )
    peer_groups = materialize(_assign_peer_groups(doc_stats, min_peers))
    exploded_group = explode(array("own", "wider", _group_key())).alias("group")
    peers = doc_stats.filter(~col("base_failed")).select(
        "spread_by", "x", exploded_group
    )
    peers = join_skewed(
        peers, peer_groups.select("group").distinct(), ["group"], "spread_by"
    )
    fits = robust_scatter.fit(materialize(peers), list(_FEATURE_FLOORS.values()))

    stats_with_group = join_skewed(doc_stats, peer_groups, ["own"], "spread_by")
    distance = F.round(sqrt(F.abs("distance")), 6)
    passes_filters = ~col("base_failed") & coalesce(distance <= max_distance, lit(True))
    return robust_scatter.with_mahalanobis_distance(
        stats_with_group, fits, len(_FEATURE_FLOORS)
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_filters.alias("kept"),
        distance.alias("distance")
    )
