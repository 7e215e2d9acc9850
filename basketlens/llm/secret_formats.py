"""Secrets in texts: by fixed rules, and by formats learned from labelled credentials.

For each kind of credential a probabilistic automaton is inferred.  The
examples form a prefix tree with a count on every step; two states whose
next characters and ends are equally frequent, as far as their counts can
tell, become one.  A string that no rule finds is a secret if it is much
likelier by the automaton of some kind than by the one of ordinary strings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.rows import batches_of, first_rows, with_computed

KINDS = ["assign", "access", "hex"]
_ASSIGNED = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Strings that may be secrets without a rule for them: long, with a letter and a digit.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_MIXED = re.compile(r"[A-Za-z].*[0-9]|[0-9].*[A-Za-z]")
ORDINARY = "ordinary"
# Characters that a candidate can have.
SIGNS = 68
LONGEST_EXAMPLE = 200
SPANS = "array<struct<kind:string,start:long,end:long,learned:boolean>>"


class Span(NamedTuple):
    """Where a secret of some kind stands, in code points with an exclusive end."""

    start: int
    end: int
    kind: str
    value: str


def known_secrets(text: str) -> list[Span]:
    """What the fixed rules find, kind after kind.

    Values after a password-like name have 6 characters or more, access keys
    20 and hexadecimal strings 24.  Spans of different kinds may overlap.
    """
    found = [Span(*m.span(), "assign", m[1]) for m in _ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [Span(*m.span(), "access", m[0]) for m in _ACCESS_KEY.finditer(text)]
    return found + [Span(*m.span(), "hex", m[0]) for m in _HEX.finditer(text)]


def unknown_candidates(text: str, known: list[Span]) -> Iterator[Span]:
    """Strings of the shape of a secret that touch nothing in ``known``."""
    taken = sorted((s.start, s.end) for s in known)
    for m in _CANDIDATE.finditer(text):
        if _MIXED.search(m[0]) and not any(start < m.end() and m.start() < end for start, end in taken):
            yield Span(*m.span(), ORDINARY, m[0])


class FormatAutomaton:
    """A probabilistic automaton inferred from example strings by merging states.

    ``doubt`` is the chance of keeping two states apart that are the same.
    """

    def __init__(self, examples: Iterable[str], doubt: float = 0.01) -> None:
        self.steps: list[dict[str, int]] = [{}]
        self.counts: list[dict[str, int]] = [{}]
        self.ends = [0]
        for example in examples:
            state = 0
            for sign in example:
                if sign not in self.steps[state]:
                    self.steps[state][sign] = len(self.steps)
                    self.steps.append({})
                    self.counts.append({})
                    self.ends.append(0)
                self.counts[state][sign] = self.counts[state].get(sign, 0) + 1
                state = self.steps[state][sign]
            self.ends[state] += 1
        self.seen = [e + sum(c.values()) for e, c in zip(self.ends, self.counts)]
        self._merge_states(math.sqrt(0.5 * math.log(2 / doubt)))

    def _merge_states(self, width: float) -> None:
        """Compare the states after the settled ones, the most frequent first, with each of these."""
        settled = [0]
        while True:
            after = ((self.seen[t], -s, c) for s in settled for c, t in self.steps[s].items() if t not in settled)
            if not (first := max(after, default=None)):
                break
            above, sign = -first[1], first[2]
            state = self.steps[above][sign]
            same = next((s for s in settled if self._alike(s, state, width)), None)
            if same is None:
                settled.append(state)
            else:
                self.steps[above][sign] = same
                self._fold(same, state)
        # Only settled states are left; number them anew.
        number = {s: i for i, s in enumerate(settled)}
        self.steps = [{c: number[t] for c, t in self.steps[s].items()} for s in settled]
        self.counts, self.ends, self.seen = ([x[s] for s in settled] for x in (self.counts, self.ends, self.seen))

    def _alike(self, a: int, b: int, width: float) -> bool:
        """Whether the counts allow that both states, and those after them, are the same."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            most = width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if most >= 1:
                continue  # so few examples tell nothing, and there are fewer below
            one, other = self.counts[a], self.counts[b]
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            if any(abs(one.get(c, 0) / n - other.get(c, 0) / m) > most for c in one.keys() | other.keys()):
                return False
            pairs.extend((self.steps[a][c], self.steps[b][c]) for c in one.keys() & other.keys())
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of ``state``, a tree, and all below it to ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.seen[into] += self.seen[state]
            self.ends[into] += self.ends[state]
            for sign, below in self.steps[state].items():
                self.counts[into][sign] = self.counts[into].get(sign, 0) + self.counts[state][sign]
                if sign in self.steps[into]:
                    pairs.append((self.steps[into][sign], below))
                else:
                    self.steps[into][sign] = below

    def log_likelihood(self, text: str) -> float:
        """Mean logarithm of the probability of each character and the end.

        A character not seen in a state is unlikely there, and keeps the state.
        """
        state, total = 0, 0.0
        for sign in text:
            total += math.log((self.counts[state].get(sign, 0) + 0.5) / (self.seen[state] + 0.5 * SIGNS))
            state = self.steps[state].get(sign, state)
        total += math.log((self.ends[state] + 0.5) / (self.seen[state] + 0.5 * SIGNS))
        return total / (len(text) + 1)


Formats = dict[str, FormatAutomaton]


def labelled_credentials(docs: DataFrame, sample: int = 1000) -> DataFrame:
    """Examples for ``learn_formats`` from ``text``: ``kind`` and ``value``.

    The fixed rules label credentials; strings of such a shape that they don't
    find are labelled ordinary.  Of each kind the ``sample`` distinct values
    with the lowest hashes are returned, out of all texts; values over 200
    characters are left out.
    """
    schema = pa.schema([("kind", pa.string()), ("hash", pa.int64()), ("value", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict[int, str]] = {kind: {} for kind in (*KINDS, ORDINARY)}
        for batch in batches:
            for text in batch.column(0):
                known = known_secrets(text := text.as_py() or "")
                for span in (*known, *unknown_candidates(text, known)):
                    if len(span.value) <= LONGEST_EXAMPLE:
                        held[span.kind][xxhash.xxh3_64_intdigest(span.value) - 2**63] = span.value
            for kind, values in held.items():
                if len(values) > sample:
                    held[kind] = dict(sorted(values.items())[:sample])
        yield from batches_of(((kind, h, v) for kind, values in held.items() for h, v in values.items()), schema)

    found = docs.select(F.col("text").cast("string")).mapInArrow(label, "kind string, hash long, value string").distinct()
    return first_rows(found, ["kind"], [F.col("hash"), F.col("value")], sample, "rank").select("kind", "value")


def learn_formats(credentials: DataFrame) -> Formats:
    """One automaton for each ``kind`` of ``credentials``, learned from their ``value``.

    The examples are brought to the driver, so pass a bounded number.
    """
    examples: dict[str, list[str]] = {}
    for kind, value in credentials.where("kind is not null and value is not null").select("kind", "value").collect():
        examples.setdefault(kind, []).append(value)
    return {kind: FormatAutomaton(sorted(values)) for kind, values in examples.items()}


def likeliest_format(value: str, formats: Formats, least: float) -> str | None:
    """The kind by which ``value`` is likeliest, if the lead over ordinary strings is at least ``least``."""
    ordinary = formats[ORDINARY].log_likelihood(value) if ORDINARY in formats else -math.log(SIGNS)
    scores = {kind: formats[kind].log_likelihood(value) - ordinary for kind in KINDS if kind in formats}
    best = max(scores, key=scores.__getitem__, default=None)
    return best if best and scores[best] >= least else None


def find_secrets(docs: DataFrame, formats: Formats, least: float = 1.5) -> DataFrame:
    """Add ``secrets`` to ``docs``: all spans of ``text`` that hold a secret.

    Each has its ``kind``, ``start`` and ``end`` in code points, and whether
    only a learned format found it; they are in order of start and kind.
    ``least`` is the lead in mean log-likelihood that a learned format needs.
    Texts are searched whole; NULL and empty ones have no secrets.  All other
    columns stay, except one named ``secrets``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    kind_order = {kind: i for i, kind in enumerate(KINDS)}

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        formats = shared.value

        def search(text: str) -> list[dict]:
            known = known_secrets(text)
            spans = [(s.start, kind_order[s.kind], s.end, False) for s in known]
            for s in unknown_candidates(text, known):
                if kind := likeliest_format(s.value, formats, least):
                    spans.append((s.start, kind_order[kind], s.end, True))
            return [{"kind": KINDS[k], "start": a, "end": b, "learned": new} for a, k, b, new in sorted(spans)]

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("learned", pa.bool_())]))
        return lambda texts: [pa.array([search(x.as_py() or "") for x in texts], kind)]

    return with_computed(docs, "text", [("secrets", T.StructType.fromDDL(f"s {SPANS}")["s"].dataType)], start)
