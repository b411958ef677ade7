"""Deterministic automata over small regular expressions.

Expressions know literals, classes such as ``[A-Z0-9_]``, groups, ``|``, ``?``,
``*``, ``+`` and ``{m}`` or ``{m,}``, over ASCII characters without ``?``: that
one stands for every character outside ASCII when a text is encoded.
"""

from __future__ import annotations

from collections import defaultdict

OTHER = ord("?")


class Expression:
    """Position automaton of one expression, built while it is read.

    Every character class of the expression is a position; ``first``, ``last``
    and ``follow`` say in which order positions may match.
    """

    def __init__(self, pattern: str, reverse: bool = False):
        self.pattern, self.at = pattern, 0
        self.classes: list[frozenset[int]] = []
        self.follow: dict[int, set[int]] = defaultdict(set)
        self.empty, first, last = self._alternatives()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        if self.empty:
            raise ValueError(f"{pattern!r} matches the empty text")
        self.first, self.last = first, last
        if reverse:
            back = defaultdict(set)
            for a, following in self.follow.items():
                for b in following:
                    back[b].add(a)
            self.follow, self.first, self.last = back, last, first

    def _peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def _alternatives(self):
        empty, first, last = self._sequence()
        while self._peek() == "|":
            self.at += 1
            e, f, l = self._sequence()
            empty, first, last = empty or e, first | f, last | l
        return empty, first, last

    def _sequence(self):
        empty, first, last = True, set(), set()
        while self._peek() not in ("", "|", ")"):
            empty, first, last = self._join((empty, first, last), self._repeated())
        return empty, first, last

    def _join(self, a, b):
        for p in a[2]:
            self.follow[p] |= b[1]
        return a[0] and b[0], a[1] | b[1] if a[0] else a[1], a[2] | b[2] if b[0] else b[2]

    def _repeated(self):
        start = self.at
        part = again = self._atom()
        sign = self._peek()
        if sign == "{":
            close = self.pattern.index("}", self.at)
            least, _, more = self.pattern[self.at + 1 : close].partition(",")
            open_ended, end = self.pattern[self.at : close].endswith(","), close + 1
            if more:
                raise ValueError("a repetition has no upper bound here")
            for _ in range(int(least) - 1):
                self.at = start
                part = self._join(part, again := self._atom())
            if open_ended:
                for p in again[2]:
                    self.follow[p] |= again[1]
            self.at = end
        elif sign and sign in "?*+":
            self.at += 1
            if sign != "?":
                for p in part[2]:
                    self.follow[p] |= part[1]
            part = (part[0] or sign != "+", part[1], part[2])
        return part

    def _atom(self):
        char = self._peek()
        self.at += 1
        if char == "(":
            part = self._alternatives()
            self.at += 1
            return part
        if char == "[":
            close = self.pattern.index("]", self.at)
            chars = self._members(self.pattern[self.at : close])
            self.at = close + 1
        else:
            if char == "\\":
                char = self._peek()
                self.at += 1
            chars = {ord(char)}
        if OTHER in chars or max(chars) > 127:
            raise ValueError("expressions are over ASCII characters without '?'")
        self.classes.append(frozenset(chars))
        return False, {len(self.classes) - 1}, {len(self.classes) - 1}

    @staticmethod
    def _members(body: str) -> set[int]:
        chars, at = set(), 0
        while at < len(body):
            if body[at + 1 : at + 2] == "-" and at + 2 < len(body):
                chars |= set(range(ord(body[at]), ord(body[at + 2]) + 1))
                at += 3
            else:
                chars.add(ord(body[at]))
                at += 1
        return chars


class Automaton:
    """A minimal deterministic automaton in one transition array.

    State ``s`` on byte ``b`` goes to ``table[s + b]``; states are multiples of
    128. Those from ``accepting`` on end a match, and ``rules[s]`` tells of which
    expressions. A searching automaton looks for matches that start anywhere;
    its start state 0 means that nothing is under way. Any other automaton
    matches from its first byte, and ``dead`` means that nothing can match.
    """

    def __init__(self, expressions: list[Expression], search: bool):
        table, accepts = self._subsets(expressions, search)
        self._minimise(table, accepts)

    @staticmethod
    def _subsets(expressions, search):
        start = frozenset((k, -1) for k in range(len(expressions)))
        states, table, accepts = {start: 0}, [], []
        queue = [start]
        for state in queue:  # grows while it is read
            accepts.append(frozenset(k for k, p in state if p in expressions[k].last))
            moves: dict[int, set] = defaultdict(set)
            for k, p in state:
                x = expressions[k]
                for q in x.first if p < 0 else x.follow[p]:
                    for char in x.classes[q]:
                        moves[char].add((k, q))
            row = []
            for char in range(128):
                to = frozenset(moves.get(char, ())) | (start if search else frozenset())
                if to not in states:
                    states[to] = len(states)
                    queue.append(to)
                row.append(states[to])
            table.append(row)
        return table, accepts

    def _minimise(self, table, accepts):
        """Refine blocks of states until all members of a block behave alike."""
        names: dict = {}
        block = [names.setdefault(a, len(names)) for a in accepts]
        while True:
            names = {}
            finer = [names.setdefault((block[s], *map(block.__getitem__, row)), len(names)) for s, row in enumerate(table)]
            if len(names) == len(set(block)):
                break
            block = finer
        members = {b: s for s, b in reversed(list(enumerate(finer)))}
        order = sorted(members, key=lambda b: (bool(accepts[members[b]]), members[b]))
        place = {b: k * 128 for k, b in enumerate(order)}
        self.table = [place[finer[to]] for b in order for to in table[members[b]]]
        self.start = place[finer[0]]
        self.accepting = 128 * sum(not accepts[members[b]] for b in order)
        self.rules = {place[b]: tuple(sorted(accepts[members[b]])) for b in order if accepts[members[b]]}
        dead = [s for s in range(0, self.accepting, 128) if all(t == s for t in self.table[s : s + 128])]
        self.dead = dead[0] if dead else -1
