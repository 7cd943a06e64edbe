"""Secrets in texts, found by one automaton for all rules.

The rules' regular expressions are combined into one deterministic automaton by
subset construction, minimised, and stored as a transition array. A text is
read once, byte by byte; the automaton tells where matches of each rule end. A
small automaton of the rule alone then reads backwards from there to its start.
A private key is recognised by its first line and followed from there to its end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from re import _constants as op
from re import _parser as parser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. The expression must be ASCII and end in a repeated class or fixed text.

    Matches are the leftmost, longest and non-overlapping ones; those whose group
    ``group`` (0: all) has less than ``least`` characters are dropped afterwards.
    The others go on as far as ``rest`` matches, which may be any expression that
    also matches nothing.
    """
    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False
    rest: str = ""


#: What may stand between the lines of a key: white space, quotes, signs of code and mail, and escaped line ends.
BETWEEN = r"""(?:[\s"'`,;>#*|+]|\\+[nrt]?)*+"""
#: A key after its first line: header lines, then all up to the END line or, in a text cut short, the long base64 lines.
KEY_LINES = (rf"(?:{BETWEEN}[A-Za-z]++-[A-Za-z]++:\s*+[^\s\\]++)*+"
             r"""(?:[A-Za-z0-9+/=\s"'`,;>#*|\\]*+-----END [A-Z ]*PRIVATE KEY-----"""
             rf"|(?:{BETWEEN}[A-Za-z0-9+/]{{16,}}+=*+)++(?:{BETWEEN}[A-Za-z0-9+/]++(?:=++|\Z))?|)")

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{8,}", 0, 24),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_LINES),
)
#: The kinds that count as certain.
BASE = ("assign", "access", "hex")
MASK = "[secret]"


class Moves:
    """A non-deterministic automaton: per state its (bytes, next state) moves and its free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tree, start: int, any_case: bool, backwards: bool) -> int:
        """Add an expression after ``start``; return the state it ends in."""
        for what, value in reversed(list(tree)) if backwards else tree:
            more = lambda part, at: self.add(part, at, any_case, backwards)
            if what is op.SUBPATTERN:
                start = more(value[3], start)
            elif what is op.BRANCH:
                end = self.state()
                for part in value[1]:
                    self.free[more(part, start)].append(end)
                start = end
            elif what is op.MAX_REPEAT:
                low, high, part = value
                for _ in range(low):
                    start = more(part, start)
                if high is op.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[more(part, loop)].append(loop)
                    start = loop
                else:
                    ends = [start]
                    for _ in range(high - low):
                        ends.append(more(part, ends[-1]))
                    start = self.state()
                    for end in ends:
                        self.free[end].append(start)
            else:
                end = self.state()
                self.moves[start].append((frozenset(byte_set(what, value, any_case)), end))
                start = end
        return start

    def closed(self, states: set[int]) -> frozenset:
        """The states with all that free moves reach."""
        todo, found = list(states), set(states)
        while todo:
            new = set(self.free[todo.pop()]) - found
            found |= new
            todo.extend(new)
        return frozenset(found)


def byte_set(what, value, any_case: bool) -> set[int]:
    if what is op.LITERAL:
        found = {value}
    elif what is op.IN:
        found = set()
        for kind, part in value:
            found |= {part} if kind is op.LITERAL else set(range(part[0], part[1] + 1)) if kind is op.RANGE else _refuse(kind)
    else:
        _refuse(what)
    return found | {ord(chr(b).swapcase()) for b in found if any_case and chr(b).isalpha()}


def _refuse(what) -> set:
    raise ValueError(f"secret rules can't use {what}")


@dataclass
class Automaton:
    """classes: byte -> class, for bytes.translate. table: state + class -> state; states are multiples of the class
    count, those that accept have the highest numbers, and state 0 is the start. accepts: rules by state."""
    classes: bytes
    table: list[int]
    first_accept: int
    accepts: dict[int, tuple[int, ...]]
    dead: int


def compile_rules(rules: tuple[Rule, ...], anywhere: bool = True, backwards: bool = False) -> Automaton:
    """One minimal deterministic automaton; ``anywhere`` lets matches begin at every byte."""
    nfa = Moves()
    start, ends = nfa.state(), {}
    for number, rule in enumerate(rules):
        own = nfa.state()
        nfa.free[start].append(own)
        ends[nfa.add(parser.parse(rule.pattern), own, rule.any_case, backwards)] = number
    # Bytes that no move tells apart form a class.
    sets = sorted({bytes_ for moves in nfa.moves for bytes_, _ in moves}, key=sorted)
    kinds = {b: tuple(b in s for s in sets) for b in range(256)}
    names = {kind: i for i, kind in enumerate(dict.fromkeys(kinds.values()))}
    samples = {names[kind]: b for b, kind in kinds.items()}
    # Subset construction.
    first = nfa.closed({start})
    numbers, rows, todo = {first: 0}, [], [first]
    while todo:
        states = todo.pop(0)
        row = []
        for c in range(len(names)):
            reached = {end for s in states for bytes_, end in nfa.moves[s] if samples[c] in bytes_}
            after = nfa.closed(reached | ({start} if anywhere else set()))
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in numbers]
    # Minimisation: split blocks of states until all in a block move alike.
    block, count = accepts, 0
    while len(set(block)) != count:
        count = len(set(block))
        signs = [(block[i], *(block[j] for j in row)) for i, row in enumerate(rows)]
        ids = {sign: i for i, sign in enumerate(dict.fromkeys(signs))}
        block = [ids[sign] for sign in signs]
    kept = {b: i for i, b in reversed(list(enumerate(block)))}
    order = sorted(kept, key=lambda b: (bool(accepts[kept[b]]), b != block[0]))
    width = len(names)
    place = {b: i * width for i, b in enumerate(order)}
    table = [place[block[j]] for b in order for j in rows[kept[b]]]
    dead = next((place[b] for b in order if not accepts[kept[b]] and all(block[j] == b for j in rows[kept[b]])), -1)
    return Automaton(bytes(names[kinds[b]] for b in range(256)), table,
                     next((place[b] for b in order if accepts[kept[b]]), len(table)),
                     {place[b]: accepts[kept[b]] for b in order}, dead)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.all = compile_rules(rules)
        self.back = [compile_rules((rule,), anywhere=False, backwards=True) for rule in rules]
        self.exact = [re.compile(rule.pattern, re.IGNORECASE * rule.any_case | re.ASCII) for rule in rules]
        self.rest = [re.compile(rule.rest.encode()) for rule in rules]

    def ends(self, data: bytes) -> dict[int, list[int]]:
        """By rule, where its matches end: one pass over the bytes."""
        table, first_accept, accepts = self.all.table, self.all.first_accept, self.all.accepts
        found: dict[int, list[int]] = {}
        state = 0
        for at, c in enumerate(data.translate(self.all.classes)):
            state = table[state + c]
            if state >= first_accept:
                for rule in accepts[state]:
                    own = found.setdefault(rule, [])
                    if own and own[-1] == at:
                        own[-1] = at + 1  # the match goes on
                    else:
                        own.append(at + 1)
        return found

    def start(self, rule: int, data: bytes, end: int, least: int) -> int:
        """The earliest start, from ``least`` on, of a match that ends at ``end``; -1 if there is none."""
        back, state, found = self.back[rule], 0, -1
        for at in range(end - 1, least - 1, -1):
            state = back.table[state + back.classes[data[at]]]
            if state == back.dead:
                break
            if state >= back.first_accept:
                found = at
        return found

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of all secrets by start, then in the rules' order; in characters, the end exclusive."""
        data = (text or "").encode()
        found = []
        for rule, ends in self.ends(data).items():
            last = 0
            for end in ends:
                start = self.start(rule, data, end, last)
                if start < 0:
                    continue
                last = end
                match = self.exact[rule].fullmatch(data[start:end].decode())
                if match and len(match[self.rules[rule].group]) >= self.rules[rule].least:
                    last = self.rest[rule].match(data, end).end()
                    found.append((start, rule, last))
        found.sort()
        if len(data) != len(text or ""):
            places, at, seen = {}, 0, 0
            for place in sorted({x for start, _, end in found for x in (start, end)}):
                seen += len(data[at:place].decode())
                at = place
                places[place] = seen
            found = [(places[start], rule, places[end]) for start, rule, end in found]
        return [(self.rules[rule].kind, start, end) for start, rule, end in found]


@cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """Compiled once, on the driver; tasks get the arrays."""
    return Scanner(rules)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans (kind, start, end) of every row; a null or empty text has none. Repeated rows stay."""
    find = scanner(rules).spans

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in find(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], ["doc_id", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {key}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def mask_text(text: str | None, find) -> str | None:
    """The text with each secret, or run of overlapping secrets, replaced by a mark."""
    out, last = [], 0
    for _, start, end in find(text):
        if start >= last:
            out += [text[last:start], MASK]
        last = max(last, end)
    return "".join(out) + text[last:] if out else text


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; other columns and all rows stay as they are."""
    at = docs.columns.index("text")

    find = scanner(rules).spans

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([mask_text(text.as_py(), find) for text in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(mask, docs.schema)


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with a checksum of the certain ones."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
