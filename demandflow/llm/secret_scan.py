"""Find credentials: fixed patterns first, then further strings that look like them.

What the patterns find are labelled credentials. For each kind a probabilistic automaton is inferred from them:
their character formats form a prefix tree whose states merge wherever their outgoing frequencies agree within
a Hoeffding bound. How often each character follows the three before it is counted over all other strings of
credential characters. Each such string counts as a credential if its format is much more likely among the labelled
credentials than among the others.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import Remembered, slices, text_bytes
from demandflow.sources.tables import materialize

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")  # as wide as what follows a label
PART = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
# Digits, hexadecimal letters, other small letters and capitals count as one character each; signs stay.
CLASSES = {c: k for k, letters in {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz",
                                   "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}.items() for c in letters}
FORMAT = str.maketrans(CLASSES)
UNSEEN = log(1e-4)
BEFORE = 3
CHARACTERS = 11  # four classes, six signs and the end
START, END = "^" * BEFORE, "$"
SPANS = "array<struct<kind: string, begin: int, end: int, value: string>>"


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Matches of the fixed patterns, ordered by start and kind; positions are code points."""
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, known: list[tuple[str, int, int, str]]) -> Iterator[tuple[str, int, int, str]]:
    """Strings that could follow a label, apart from those already found; after one with dots come its parts."""
    begins, ends = [s[1] for s in known], list(accumulate((s[2] for s in known), max))

    def free(m: re.Match) -> bool:
        before = bisect_left(begins, m.end())
        return not (before and ends[before - 1] > m.start())

    for m in CANDIDATE.finditer(text):
        if free(m):
            yield "format", *m.span(), m[0]
        if "." in m[0]:
            yield from (("format", *p.span(), p[0]) for p in PART.finditer(text, *m.span()) if free(p))


def strings(text: str) -> set[str]:
    """The distinct values that ``candidates`` gives for a text in which nothing is known."""
    found = set(CANDIDATE.findall(text))
    return found.union(*(PART.findall(s) for s in found if "." in s))


def chosen(text: str, known: list[tuple[str, int, int, str]], accepted: dict[str, bool]) -> Iterator[tuple[str, int, int, str]]:
    """The accepted candidates, without parts of one that is accepted as a whole."""
    end = 0
    for s in candidates(text, known) if any(map(accepted.__getitem__, strings(text))) else ():
        if s[1] >= end and accepted[s[3]]:
            end = s[2]
            yield s


class FormatAutomaton:
    """Probabilistic automaton over credential formats, inferred by merging states of a prefix tree."""

    def __init__(self, formats: dict[str, int], labelled: int, alpha: float = 0.05):
        #: How many different credentials of the kind there are, of which ``formats`` may be a sample.
        self.labelled = labelled
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [defaultdict(int)]  # by state: how often each character followed, "" for the end
        for text, n in formats.items():
            state = 0
            for c in text:
                self.seen[state][c] += n
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.seen.append(defaultdict(int))
                state = self.next[state][c]
            self.seen[state][""] += n
        self._bound = sqrt(log(2 / alpha) / 2)
        self._merge_states()
        self._steps = [{c: log(n / sum(seen.values())) for c, n in seen.items()} for seen in self.seen]
        #: What all given formats reach.
        self.least = min(map(self.score, formats), default=0.0)

    def _merge_states(self) -> None:
        settled, open_edges = [0], deque((0, c) for c in sorted(self.next[0]))
        while open_edges:
            parent, c = open_edges.popleft()
            state = self.next[parent][c]
            target = next((r for r in settled if self._compatible(r, state)), None)
            if target is None:
                settled.append(state)
                open_edges.extend((state, x) for x in sorted(self.next[state]))
            else:
                self.next[parent][c] = target
                open_edges.extend(self._fold(target, state, set(settled)))

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
            bound = self._bound * (1 / sqrt(n) + 1 / sqrt(m))
            if any(abs(self.seen[a].get(c, 0) / n - self.seen[b].get(c, 0) / m) > bound for c in {*self.seen[a], *self.seen[b]}):
                return False
            pairs += [(self.next[a][c], x) for c, x in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, target: int, state: int, settled: set[int]) -> list[tuple[int, str]]:
        """Add the subtree of ``state`` to ``target``; return the edges that settled states gain."""
        gained, pairs = [], [(target, state)]
        while pairs:
            a, b = pairs.pop()
            for c, n in self.seen[b].items():
                self.seen[a][c] += n
            for c, x in self.next[b].items():
                if c in self.next[a]:
                    pairs.append((self.next[a][c], x))
                else:
                    self.next[a][c] = x
                    if a in settled:
                        gained.append((a, c))
        return gained

    def score(self, text: str) -> float:
        """Mean log-likelihood per character, the end included; an unseen step costs as much as one in ten thousand."""
        state, total = 0, 0.0
        for c in [*text, ""]:
            total += self._steps[state].get(c, UNSEEN)
            state = self.next[state].get(c, 0)
        return total / (len(text) + 1)


class FormatChain:
    """How often each format character follows the ``BEFORE`` characters before it, over any number of strings."""

    def __init__(self, steps: dict[tuple[str, str], int]):
        self._steps = {before + c: n for (before, c), n in steps.items()}
        self._total = defaultdict(int)
        for (before, _), n in steps.items():
            self._total[before] += n
        self.size = self._total.get(START, 0)

    def score(self, text: str) -> float:
        """Mean log-likelihood per character, the end included.

        Every step counts once more than it was seen, so that a few strings are not learned by heart.
        """
        padded, total = START + text + END, 0.0
        for k in range(len(text) + 1):
            before, step = padded[k : k + BEFORE], padded[k : k + BEFORE + 1]
            total += log((self._steps.get(step, 0) + 1) / (self._total.get(before, 0) + CHARACTERS))
        return total / (len(text) + 1)


@dataclass
class Formats:
    """One automaton per kind of credential, and the chain of the other strings."""

    automata: dict[str, FormatAutomaton]
    others: FormatChain

    def accepts(self, text: str) -> bool:
        """True if the format is as likely as that of some labelled credential, and much less likely among other strings.

        The ratio of the likelihoods must exceed the root of the number of other strings per labelled one: chance
        finds stay rare, and credentials that stand among the other strings do not hide their own format. Both numbers
        grow with the corpus, so more documents of the same sort leave the bar where it is.
        """
        scores = [(a.score(text), a) for a in self.automata.values()]
        scores = [(s, a) for s, a in scores if s >= a.least]
        if not scores:
            return False
        other = self.others.score(text)
        return any((s - other) * (len(text) + 1) > log(max(self.others.size, 1) / a.labelled) / 2 for s, a in scores)


def count_steps(strings: DataFrame) -> DataFrame:
    """Over all values of kind ``format``: how often (``n``) the character ``c`` follows the characters ``before`` it.

    Formats have ten different characters, so the result has at most 11 ** (BEFORE + 1) rows.
    """
    formats = strings.where(F.col("kind") == "format").groupBy(
        F.translate("value", "".join(CLASSES), "".join(CLASSES.values())).alias("format")).agg(F.count("*").alias("n"))
    letters = F.split(F.concat(F.lit(START), "format", F.lit(END)), "")
    # A one-element array gives the letters a name, so that they are split once and not for every step.
    steps = F.transform(F.array(letters), lambda x: F.transform(F.sequence(F.lit(BEFORE), F.size(x) - 1), lambda k: F.struct(
        F.concat(*(x[k - back] for back in range(BEFORE, 0, -1))).alias("before"), x[k].alias("c"))))
    return formats.select("n", F.explode(steps[0]).alias("s")).groupBy("s.before", "s.c").agg(F.sum("n").alias("n"))


def infer_formats(strings: DataFrame, most: int = 1000, longest: int = 128) -> Formats:
    """Infer automata from at most ``most`` values of each kind, of at most ``longest`` characters.

    ``strings`` has the columns ``kind`` and ``value`` without repeated rows. Labelled values are chosen by their hash.
    Strings of the kind ``format`` are those without a label; all of them count.
    """
    labelled = {r["kind"]: r["n"] for r in strings.where(F.col("kind") != "format").groupBy("kind").agg(F.count("*").alias("n")).collect()}
    automata = {}
    for kind in labelled:
        formats = defaultdict(int)
        known = strings.where((F.col("kind") == kind) & (F.length("value") <= longest))
        for r in known.orderBy(F.xxhash64("value"), "value").limit(most).collect():
            formats[r.value.translate(FORMAT)] += 1
        if formats:
            automata[kind] = FormatAutomaton(formats, labelled[kind])
    steps = count_steps(strings).collect() if automata else []
    return Formats(automata, FormatChain({(r.before, r.c): r.n for r in steps}))


def _strings(batches: Iterator[pa.RecordBatch], most: int = 300_000) -> Iterator[pa.RecordBatch]:
    """Labelled credentials and all other candidates with their kind; few are repeated."""
    labelled, others = set(), set()

    def pack():
        kinds, values = [k for k, _ in labelled] + ["format"] * len(others), [v for _, v in labelled] + [*others]
        return pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], names=["kind", "value"])

    for batch in batches:
        for data in batch.column(1).to_pylist():
            text = data.decode("utf-8", "replace")
            known = pattern_spans(text)
            labelled.update((s[0], s[3]) for s in known)
            others.update((s[3] for s in candidates(text, known)) if known else strings(text))
            if len(labelled) + len(others) > most:
                yield pack()
                labelled.clear()
                others.clear()
    yield pack()


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Credentials in every whole text.

    Returns one row per input row: the id, ``base`` (matches of the fixed patterns) and ``learned`` (further strings whose
    format is that of a credential), both arrays of kind, begin, end and value, ordered by begin. Positions count
    code points, the end is exclusive. A null or empty text has none; without any labelled credential nothing is learned.
    """
    given = docs.select(F.col(doc_id).alias("id"), text_bytes(text).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    formats = infer_formats(materialize(given.mapInArrow(_strings, "kind string, value string").distinct()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        row = lambda s: dict(zip(("kind", "begin", "end", "value"), s, strict=True))
        by_format = Remembered(formats.accepts)
        accepted = Remembered(lambda value: by_format[value.translate(FORMAT)])
        for batch in slices(batches):
            base, learned = [], []
            for data in batch.column(1).to_pylist():
                text = data.decode("utf-8", "replace")
                known = pattern_spans(text)
                base.append([row(s) for s in known])
                learned.append([row(s) for s in chosen(text, known, accepted)] if formats.automata else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, spans), pa.array(learned, spans)], names=["id", "base", "learned"])

    return given.mapInArrow(scan, f"id {kind}, base {SPANS}, learned {SPANS}").withColumnRenamed("id", doc_id)
