"""Secrets in texts, found by one automaton for all rules.

The rules are regular expressions over ASCII.  Together they are compiled to a
deterministic automaton (subset construction, then minimisation) whose
transition table is indexed by state and byte, so one pass over a text tells
which rules match in it.  Bytes after which the automaton is always back at its
start, such as a line break, cut the texts into stretches that no match
crosses; the stretches are read side by side.  Longer stretches are read in
pieces: first it is worked out where each piece leads from every state, which
few bytes narrow down to a few, then all pieces are read from the state that the
ones before them lead to.  Only where a rule was seen does
its expression run, to tell the exact span.  A private key is seen by its first
line; its span goes on through the END line or, if that is missing, through the
lines of base64 that follow.

Spans count code points, the end excluded.  Matches of one rule never overlap,
the leftmost is taken; different rules may overlap.  A NULL text is an empty
one and has no secrets.
"""

from __future__ import annotations

import functools
import re
from re import _constants as kinds
from re import _parser as expressions

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# What a rule's matches begin with, the characters that follow, and how many
# of those there must be; fewer make no secret but are still passed over.  The
# others are published formats of access tokens and private keys.
RULES = {
    "assign": (r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)", r"[A-Za-z0-9+/_.=-]", 6),
    "access": (r"AKIA", r"[A-Z0-9]", 16),
    "hex": (r"", r"[0-9a-f]", 24),
    "github": (r"gh[pousr]_", r"[A-Za-z0-9]", 36),
    "slack": (r"xox[abprs]-", r"[A-Za-z0-9-]", 15),
    "jwt": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", r"[A-Za-z0-9_-]", 10),
    "github_fine": (r"github_pat_", r"[A-Za-z0-9_]", 82),
    "gitlab": (r"glpat-", r"[A-Za-z0-9_-]", 20),
    "google": (r"AIza", r"[A-Za-z0-9_-]", 35),
    "stripe": (r"[rs]k_live_", r"[A-Za-z0-9]", 24),
    "sendgrid": (r"SG\.", r"[A-Za-z0-9_.-]", 66),
    "npm": (r"npm_", r"[A-Za-z0-9]", 36),
    "pypi": (r"pypi-AgE", r"[A-Za-z0-9_-]", 50),
    "digitalocean": (r"do[opr]_v1_", r"[0-9a-f]", 64),
    "shopify": (r"shp(?:at|ca|pa|ss)_", r"[0-9a-fA-F]", 32),
    "private_key": (r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY----", r"-", 1),
}
# What ends a private key or begins the next one, and the base64 of a key without an end: long runs, whatever
# stands between them, and shorter ones that fill a line.
_KEY_MARK = re.compile(rb"-----(BEGIN|END) (?:[A-Z]+ )*PRIVATE KEY-----+")
_KEY_LINES = re.compile(
    rb"(?:\s*(?:Proc-Type|DEK-Info):[^\n]*)*"
    rb"(?:(?:[\s\"'>#*|,]|\\[nr])*+[A-Za-z0-9+/=]{20,}+"
    rb"|(?:\s*\n|\\n)[\x20\t>#*|\"']*+[A-Za-z0-9+/=]++(?=[\x20\t\r\"',]*(?:\n|\\n|\Z)))*"
)
STRETCH = 2048
# Pieces of long stretches whose ways through the automaton are worked out together.
PIECES = 256


def _key_end(data: bytes, start: int, end: int) -> int:
    """Where the private key ends whose first line ends at ``start``, in a text up to ``end``."""
    mark = _KEY_MARK.search(data, start, end)
    return (mark if mark and mark[1] == b"END" else _KEY_LINES.match(data, start, end)).end()


def _bytes_of(items: list, any_case: bool) -> frozenset[int]:
    """The bytes that a character or a set of an expression stands for."""
    found: set[int] = set()
    for kind, value in items:
        if kind is kinds.LITERAL:
            found.add(value)
        elif kind is kinds.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"rules cannot use {kind}")
    if any_case:
        found |= {ord(f(chr(b))) for b in found if b < 128 for f in (str.lower, str.upper)}
    return frozenset(found)


class _Steps:
    """A non-deterministic automaton: per state the (bytes, next state) moves and the free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, parsed, start: int, any_case: bool = False) -> int:
        """Append an expression after ``start`` and return the state at its end."""
        for kind, value in parsed:
            if kind in (kinds.LITERAL, kinds.IN):
                end = self.state()
                self.moves[start].append((_bytes_of(value if kind is kinds.IN else [(kind, value)], any_case), end))
                start = end
            elif kind is kinds.SUBPATTERN:
                start = self.add(value[3], start, any_case or bool(value[1] & re.IGNORECASE))
            elif kind is kinds.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start, any_case)].append(end)
                start = end
            elif kind is kinds.MAX_REPEAT:
                least, most, part = value
                for _ in range(least):
                    start = self.add(part, start, any_case)
                if most is kinds.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(part, loop, any_case)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(part, start, any_case)
                    self.free[start].append(end)
                    start = end
            else:
                raise ValueError(f"rules cannot use {kind}")
        return start

    def reach(self, states: set[int]) -> frozenset[int]:
        """The states and all that free moves lead to."""
        found, waiting = set(states), list(states)
        while waiting:
            for state in self.free[waiting.pop()]:
                if state not in found:
                    found.add(state)
                    waiting.append(state)
        return frozenset(found)


def build_automaton(patterns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(next state by state and byte, bit set of the patterns that end there); state 0 is the start."""
    steps = _Steps()
    start = steps.state()
    ends = {steps.add(expressions.parse(p.encode()), start): 1 << i for i, p in enumerate(patterns)}
    first = steps.reach({start})
    numbers, waiting, table = {first: 0}, [first], []
    for states in waiting:  # grows while it is read
        targets: list[set[int]] = [set() for _ in range(256)]
        for state in states:
            for allowed, target in steps.moves[state]:
                for byte in allowed:
                    targets[byte].add(target)
        row, known = [], {}
        for target in map(frozenset, targets):
            if target not in known:
                # A match may begin anywhere, so the start is always among the states.
                reached = steps.reach(target | {start})
                if reached not in numbers:
                    numbers[reached] = len(numbers)
                    waiting.append(reached)
                known[target] = numbers[reached]
            row.append(known[target])
        table.append(row)
    table = np.array(table)
    seen = np.array([sum(ends.get(state, 0) for state in states) for states in waiting])
    # States are the same if they end the same patterns and lead to the same states for every byte.
    group, count = np.unique(seen, return_inverse=True)[1], 0
    while group.max() + 1 != count:
        count = group.max() + 1
        group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
    order = np.unique(group, return_index=True)[1]
    swap = np.arange(count)
    swap[[0, group[0]]] = swap[[group[0], 0]]
    small, marks = np.zeros((count, 256), np.int64), np.zeros(count, np.int64)
    small[swap], marks[swap] = swap[group[table[order]]], seen[order]
    return small, marks


class Scanner:
    """Finds the spans of all rules in many texts at once."""

    def __init__(self, rules: dict[str, tuple[str, str, int]] = RULES):
        self.kinds = list(rules)
        self._exact = [(re.compile(f"{a}({tail}+)".encode()), least) for a, tail, least in rules.values()]
        # After a beginning one character is enough to look closer, which keeps the automaton small.
        enough = [f"{a}{tail}{{{1 if a else least}}}" for a, tail, least in rules.values()]
        table, self._marks = build_automaton(enough)
        self._reset = (table == 0).all(axis=0)
        self._table = (table * 256).astype(np.int32).ravel()

    def _ends(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The state after each of some adjoining pieces of ``STRETCH`` bytes, of which the first starts anew."""
        count, ends = len(self._marks), [0]
        for low in range(0, len(starts), PIECES):
            own = starts[low : low + PIECES]
            place, state = np.repeat(own, count), np.tile(np.arange(count, dtype=np.int32) * 256, len(own))
            way = np.arange(len(state))  # where each piece and first state is found in ``state``
            for step in range(STRETCH):
                state = self._table[state + data[place + step]]
                if step + 1 in (2, 4, 8, 16, 64, 256):
                    # Ways that meet go on as one.
                    _, kept, back = np.unique(place * (count * 256) + state, return_index=True, return_inverse=True)
                    place, state, way = place[kept], state[kept], back.ravel()[way]
            for piece in range(len(own)):
                ends.append(int(state[way[piece * count + (ends[-1] >> 8)]]))
        return np.array(ends[1:], np.int32)

    def _seen(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Bit set of the rules seen in each stretch; all stretches advance together."""
        entries, stretch = np.zeros(len(starts), np.int32), np.arange(len(starts))
        if (lengths > 2 * STRETCH).any():
            pieces = np.where(lengths > 2 * STRETCH, -(-lengths // STRETCH), 1)
            stretch = np.repeat(stretch, pieces)
            number = np.arange(len(stretch)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts, rest = starts[stretch] + number * STRETCH, lengths[stretch] - number * STRETCH
            entries = np.zeros(len(starts), np.int32)
            for long in np.flatnonzero(pieces > 1):
                own = slice(*np.searchsorted(stretch, [long, long + 1]))
                # The last piece may be shorter; nobody needs to know where it leads.
                entries[own][1:] = self._ends(data, starts[own][:-1])
            lengths = np.where(pieces[stretch] > 1, np.minimum(rest, STRETCH), rest)
        seen = np.zeros(stretch[-1] + 1 if len(stretch) else 0, np.int64)
        np.bitwise_or.at(seen, stretch, self._read(data, starts, lengths, entries))
        return seen

    def _read(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Bit set of the rules seen in each piece, read from its entry state."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, state = starts[order], lengths[order], entries[order]
        seen = np.zeros(len(starts), np.int64)
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left") if len(lengths) else []
        for step, n in enumerate(active):
            state[:n] = self._table[state[:n] + data[starts[:n] + step]]
            seen[:n] |= self._marks[state[:n] >> 8]
        out = np.zeros_like(seen)
        out[order] = seen
        return out

    def scan(self, texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
        """Per text its (kind, start, end) spans by start, then in the order of the rules."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        parts = [(text or "").encode() for text in texts]
        joined = b"\n".join(parts) + b"\n"
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([len(part) + 1 for part in parts])
        begins = ends - [len(part) + 1 for part in parts]
        resets = np.flatnonzero(self._reset[data]) + 1
        cuts = resets[np.minimum(np.searchsorted(resets, np.arange(0, len(data), STRETCH)[1:]), len(resets) - 1)]
        edges = np.unique(np.concatenate([[0], cuts, [len(data)]]))
        seen = self._seen(data, edges[:-1], np.diff(edges))
        for stretch in np.flatnonzero(seen):
            for kind, (exact, least) in enumerate(self._exact):
                if seen[stretch] >> kind & 1:
                    for match in exact.finditer(joined, edges[stretch], edges[stretch + 1]):
                        if match.end() - match.start(1) >= least:
                            text, end = int(np.searchsorted(ends, match.start(), side="right")), match.end()
                            if self.kinds[kind] == "private_key":
                                end = _key_end(joined, end, int(ends[text]) - 1)
                            found[text].append((match.start() - begins[text], kind, end - begins[text]))
        for text, spans in enumerate(found):
            if spans:
                # Places in bytes become places in characters.
                before = np.concatenate([[0], np.cumsum(data[begins[text] : ends[text]] & 0xC0 != 0x80)])
                found[text] = [(self.kinds[k], int(before[a]), int(before[b])) for a, k, b in sorted(spans)]
        return found


@functools.lru_cache(maxsize=1)
def _scanner() -> Scanner:
    """The worker's scanner, kept between its tasks."""
    return Scanner()


def find_secrets(text: Column) -> Column:
    """An array of (kind, start, end) for a text column."""

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in _scanner().scan(list(texts))])

    return spans(text)


def redact_secrets(text: Column, mark: str = "[SECRET]") -> Column:
    """The text with a mark in place of every secret; NULL stays NULL."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = list(texts)
        for i, spans in enumerate(_scanner().scan(out)):
            parts, end = [], 0
            for _, a, b in spans:
                if a >= end:
                    parts += [out[i][end:a], mark]
                end = max(end, b)
            if spans:
                out[i] = "".join([*parts, out[i][end:]])
        return pd.Series(out, dtype="object")

    return redacted(text)
