"""Word-level suffix automaton over a set of passages (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator
from itertools import islice

SCHEMA = (
    "words binary, links array<int>, lengths array<int>, first_ids array<long>,"
    " degrees array<int>, symbols array<int>, targets array<int>"
)

# Words are never empty, so this separator prevents matches from crossing passage boundaries.
_SEPARATOR = b""


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> dict:
    """Build a suffix automaton from `(doc_id, text)` pairs and return it as `SCHEMA` columns.

    Each state represents the word sequences that share the same end positions. It stores the length
    of the longest sequence, its suffix link, and the lowest id of a document containing them.
    """
    vocabulary = {_SEPARATOR: 0}
    edges = [{}]
    links = [-1]
    lengths = [0]
    first_ids = [0]
    last = 0
    for doc_id, text in sorted(passages):
        for word in [*text.split(), _SEPARATOR]:
            symbol, state, last = (
                vocabulary.setdefault(word, len(vocabulary)),
                last,
                len(edges),
            )
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            first_ids.append(doc_id)
            while (
                state >= 0
                and (next_state := edges[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[next_state] == lengths[state] + 1:
                links[last] = next_state
                continue
            clone = len(edges)
            edges.append(edges[next_state].copy())
            links.append(links[next_state])
            lengths.append(lengths[state] + 1)
            first_ids.append(first_ids[next_state])
            links[next_state] = links[last] = clone
            while state >= 0 and edges[state][symbol] == next_state:
                edges[state][symbol] = clone
                state = links[state]
    return {
        "words": b" ".join(vocabulary),
        "links": links,
        "lengths": lengths,
        "first_ids": first_ids,
        "degrees": list(map(len, edges)),
        "symbols": [symbol for state_edges in edges for symbol in state_edges],
        "targets": [target for state_edges in edges for target in state_edges.values()],
    }


class Matcher:
    """Match texts against an automaton created by `build_automaton`."""

    def __init__(self, words, links, lengths, first_ids, degrees, symbols, targets):
        all_edges = zip(map(words.split(b" ").__getitem__, symbols), targets)
        self._edges = [dict(islice(all_edges, degree)) for degree in degrees]
        self._links = links
        self._lengths = lengths
        self._first_ids = first_ids

    def matching_statistics(self, doc_id: int, text: bytes) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among lower-id documents."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        first_ids = self._first_ids
        state = length = 0
        for word in text.split():
            while not (target := edges[state].get(word)) or first_ids[target] >= doc_id:
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            else:
                state, length = target, length + 1
            yield length

    def spans(self, doc_id: int, text: bytes, min_words: int) -> list[list[int]]:
        """Return the maximal word ranges covered by matches of at least `min_words` words."""
        spans = []
        for end, length in enumerate(self.matching_statistics(doc_id, text), 1):
            if length < min_words:
                continue
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
        return spans
