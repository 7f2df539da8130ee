"""Estimate the guesses needed to crack a password by an attacker who knows common patterns.

The password is segmented into words, dates, repeats, keyboard walks and brute-force spans, and
dynamic programming finds the segmentation with the lowest product of guesses (based on Wheeler,
USENIX Security 2016). Costs are log10 guess counts. Patterns have bounded lookahead, so run time is
linear in the password length.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, pairwise
from math import log10
from typing import NamedTuple

# Well-known passwords, most common first.
COMMON_PASSWORDS = (
    "password qwerty iloveyou admin welcome monkey login dragon letmein football master sunshine"
    " princess shadow secret baseball superman trustno1 hunter root guest test pass default"
).split()

# US keyboard rows, unshifted and shifted. Each row starts half a key right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}

_LEET_TABLE = str.maketrans("4@3105$7", "aaeiosst")
_MAX_WORD_LENGTH = 20
_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))", re.ASCII), log10(guesses))
    for pattern, guesses in [
        (_YEAR, 200),
        (rf"{_YEAR}([-./]?){_MONTH}\2{_DAY}", 200 * 366),
        (rf"{_DAY}([-./]?){_MONTH}\2(?:{_YEAR}|\d\d)", 200 * 366),
        (rf"{_MONTH}([-./]?){_DAY}\2(?:{_YEAR}|\d\d)", 200 * 366),
    ]
]
_REPEAT_PATTERN = re.compile(r"(.{1,12}?)\1++", re.DOTALL)
_BRUTE_FORCE_COST = 1.0
# The attacker must also guess the pattern type of each additional segment.
_SEGMENT_PENALTY = log10(5)


class Segment(NamedTuple):
    """The character range [`start`, `end`), matched as a single pattern."""

    kind: str
    start: int
    end: int
    cost: float


def candidate_words(password: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield (word, start, end, leetspeak multiplier) for each substring looked up when scoring."""
    lowercased = "".join(char.lower()[0] for char in password)
    for variant, leet_multiplier in {
        lowercased.translate(_LEET_TABLE): 4,
        lowercased: 1,
    }.items():
        for start in range(len(password)):
            for end in range(
                start + 3, min(start + _MAX_WORD_LENGTH, len(password)) + 1
            ):
                yield variant[start:end], start, end, leet_multiplier


def _match_dictionary_words(
    password: str, ranks: Mapping[str, int]
) -> Iterator[Segment]:
    for candidate, start, end, leet_multiplier in candidate_words(password):
        if rank := ranks.get(candidate):
            word = password[start:end]
            case_bits = min(
                sum(map(str.isupper, word)), sum(map(str.islower, word)) + 1
            )
            yield Segment(
                "word", start, end, log10(rank * leet_multiplier * 2**case_bits)
            )


def _match_dates(password: str) -> Iterator[Segment]:
    for pattern, cost in _DATE_PATTERNS:
        for match in pattern.finditer(password):
            yield Segment("date", *match.span(1), cost)


def _match_repeats(password: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT_PATTERN.finditer(password):
        unit_cost, _ = min_cost_segmentation(match[1], ranks)
        yield Segment(
            "repeat", *match.span(), unit_cost + log10(len(match[0]) / len(match[1]))
        )


def _adjacent_key_offset(from_key: str, to_key: str) -> tuple[int, int] | None:
    if from_key not in _KEY_POSITIONS or to_key not in _KEY_POSITIONS:
        return None
    offset = (
        _KEY_POSITIONS[to_key][0] - _KEY_POSITIONS[from_key][0],
        _KEY_POSITIONS[to_key][1] - _KEY_POSITIONS[from_key][1],
    )
    return offset if offset in _ADJACENT_KEY_OFFSETS else None


def _match_keyboard_walks(password: str) -> Iterator[Segment]:
    key_offsets = [_adjacent_key_offset(*keys) for keys in pairwise(password)]
    for start in range(len(key_offsets)):
        turns = 0
        for i in range(start, min(start + _MAX_WORD_LENGTH, len(key_offsets))):
            if not key_offsets[i]:
                break
            turns += i == start or key_offsets[i] != key_offsets[i - 1]
            length = i + 2 - start
            guesses = (
                len(_KEY_POSITIONS) / 2 * length * len(_ADJACENT_KEY_OFFSETS) ** turns
            )
            yield Segment("walk", start, i + 2, log10(guesses))


def min_cost_segmentation(
    password: str, ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum cost and its segments. `ranks` maps known words to 1-based ranks."""
    segments_by_end = defaultdict(list)
    matches = (
        _match_dictionary_words(password, ranks),
        _match_dates(password),
        _match_repeats(password, ranks),
        _match_keyboard_walks(password),
    )
    for segment in chain(*matches):
        segments_by_end[segment.end].append(segment)

    # For each prefix, track the best state ending in a pattern and the best ending in brute force,
    # which can be extended without another segment penalty. A state is (cost, backpointer), and a
    # backpointer is (segment, previous backpointer).
    unreachable = (float("inf"), None)
    pattern_states = [(-_SEGMENT_PENALTY, None)]
    brute_force_states = [unreachable]

    def min_by_cost(*states: tuple) -> tuple:
        return min(states, key=lambda state: state[0])

    def extend_with(segment: Segment) -> tuple:
        cost, previous = min_by_cost(
            pattern_states[segment.start], brute_force_states[segment.start]
        )
        return cost + _SEGMENT_PENALTY + segment.cost, (segment, previous)

    for end in range(1, len(password) + 1):
        char_segment = Segment("brute force", end - 1, end, _BRUTE_FORCE_COST)
        cost, previous = brute_force_states[-1]
        brute_force_states.append(
            min_by_cost(
                (cost + char_segment.cost, (char_segment, previous)),
                extend_with(char_segment),
            )
        )
        pattern_states.append(
            min_by_cost(unreachable, *map(extend_with, segments_by_end[end]))
        )

    cost, backpointer = min_by_cost(pattern_states[-1], brute_force_states[-1])
    raw_segments = []
    while backpointer:
        raw_segment, backpointer = backpointer
        raw_segments.append(raw_segment)
    segments = []
    for kind, group in groupby(reversed(raw_segments), key=lambda seg: seg.kind):
        group = list(group)
        merged_segment = Segment(
            kind, group[0].start, group[-1].end, len(group) * _BRUTE_FORCE_COST
        )
        segments += [merged_segment] if kind == "brute force" else group
    return max(cost, 0.0), segments
