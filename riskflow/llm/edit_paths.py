"""Cheapest edits that give a conversation the shape: at most one system turn, then user and assistant in turn.

A conversation is a string with one letter for each turn (``code_of`` in
:mod:`riskflow.llm.conversations` writes it):

* ``s u a x``: a sound turn whose role begins with s, u, a or anything else;
* ``S U A X``: the same, but its text is cut off;
* ``D``: a turn that has to go.

An edit path is a string as well, one letter for each edit: ``K`` keeps a
turn, ``R`` gives it the role that fits, ``D`` deletes it, ``I`` inserts an
empty turn.  The path alone tells every role of the result, since the shape
leaves no choice.

Paths of one search share their beginnings as linked nodes.  Each node knows
ancestors at distances 1, 2, 4 ... and a rolling hash of its path, so two
paths of equal cost are compared by searching for the end of what they have in
common.  Equal hashes are never trusted: the letters behind them are compared
too, once for each pair of nodes.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

#: How far the result has come: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Roles that may follow each state.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ROLE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
INSERTS = [(state, to, "I", INSERT) for state in FOLLOWS for to in FOLLOWS[state] if to != SYSTEM]

_BASE, _PRIME = 911_382_323, (1 << 61) - 1


def moves(code: str) -> list[tuple[int, int, str, int]]:
    """(state before, state after, edit, cost) of everything that may happen to a turn."""
    found = [(state, state, "D", DELETE) for state in FOLLOWS]
    if code == "D":
        return found
    extra, role = (CUT_OFF if code.isupper() else 0), ROLE_OF.get(code.lower())
    for state, after in FOLLOWS.items():
        found += [(state, to, "K", extra) for to in after if to == role]
        found += [(state, to, "R", RENAME + extra) for to in after if to != SYSTEM]
    return found


MOVES = {code: moves(code) for code in "suaxSUAXD"}


class Paths:
    """All paths of one search as a tree; a path is the number of its last node, 0 the empty one."""

    def __init__(self):
        self.letter, self.length, self.digest = [""], [0], [0]
        self.up: list[list[int]] = [[]]
        self.same = [0]  # nodes whose paths were found equal, letter by letter, have one number here

    def extend(self, path: int, letter: str) -> int:
        node = len(self.letter)
        self.letter.append(letter)
        self.length.append(self.length[path] + 1)
        self.digest.append((self.digest[path] * _BASE + ord(letter)) % _PRIME)
        above, k = [path], 0
        while k < len(self.up[above[k]]):
            above.append(self.up[above[k]][k])
            k += 1
        self.up.append(above)
        self.same.append(node)
        return node

    def ancestor(self, path: int, length: int) -> int:
        while self.length[path] > length:
            path = self.up[path][(self.length[path] - length).bit_length() - 1]
        return path

    def equal(self, a: int, b: int) -> bool:
        """Whether two paths of one length have the same letters, after their hashes agreed."""
        seen = []
        while self.same[a] != self.same[b]:
            if self.letter[a] != self.letter[b]:
                return False
            seen.append((a, b))
            a, b = self.up[a][0], self.up[b][0]
        for a, b in seen:
            self.same[b] = self.same[a]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether path ``a`` comes before ``b`` in the order of their letters."""
        shorter = min(self.length[a], self.length[b])
        x, y = self.ancestor(a, shorter), self.ancestor(b, shorter)
        if self.digest[x] == self.digest[y]:
            return self.length[a] < self.length[b] if self.equal(x, y) else self.text(a) < self.text(b)
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and self.digest[self.up[x][k]] != self.digest[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if not self.equal(self.up[x][0], self.up[y][0]):
            return self.text(a) < self.text(b)
        return self.letter[x] < self.letter[y]

    def text(self, path: int) -> str:
        letters = []
        while path:
            letters.append(self.letter[path])
            path = self.up[path][0]
        return "".join(reversed(letters))


def _step(paths: Paths, best: dict[int, tuple[int, int]], options, stay: bool) -> dict[int, tuple[int, int]]:
    """The best (cost, path) of each state after one of ``options``, or after none where ``stay``."""
    after = dict(best) if stay else {}
    for state, to, letter, cost in options:
        if state not in best:
            continue
        total = best[state][0] + cost
        if to not in after or total < after[to][0]:
            after[to] = (total, paths.extend(best[state][1], letter))
        elif total == after[to][0]:
            path = paths.extend(best[state][1], letter)
            if paths.less(path, after[to][1]):
                after[to] = (total, path)
    return after


@lru_cache(maxsize=50_000)
def cheapest(codes: str, state: int = START) -> dict[int, tuple[int, str]]:
    """From ``state``, the (cost, edits) that lead through all ``codes`` into each state; the first in letter order of the cheapest.

    Of two paths of equal cost over the same turns, none begins with the other:
    the rest would be insertions, which cost something.  So the better
    beginning stays better whatever follows.
    """
    paths = Paths()
    best = {state: (0, 0)}
    for code in ("", *codes):
        if code:
            best = _step(paths, best, MOVES[code], stay=False)
        for _ in range(2):  # three insertions in a row never pay
            best = _step(paths, best, INSERTS, stay=True)
    return {to: (cost, paths.text(path)) for to, (cost, path) in best.items()}


def join_parts(parts: list[dict[int, dict[int, tuple[int, str]]]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest edits of a whole conversation, and (state before, edits) of each part.

    ``parts`` holds the result of :func:`cheapest` for every state in which
    a part may begin.  Beginnings that all remaining paths share are set aside,
    so only what is still open is compared.
    """
    best = {START: (0, "", ())}
    for ways in parts:
        after: dict[int, tuple[int, str, tuple]] = {}
        for state, (cost, text, trace) in best.items():
            for to, (more, edits) in ways[state].items():
                found = (cost + more, text + edits, (trace, state, edits))
                if to not in after or found[:2] < after[to][:2]:
                    after[to] = found
        shared = len(commonprefix([text for _, text, _ in after.values()]))
        best = {state: (cost, text[shared:], trace) for state, (cost, text, trace) in after.items()}
    cost, _, trace = min((best[state] for state in (START, ASSISTANT) if state in best), key=lambda found: found[:2])
    chosen = []
    while trace:
        trace, state, edits = trace
        chosen.append((state, edits))
    return cost, chosen[::-1]
