"""The cheapest edits that give a conversation its proper order of roles.

A conversation should read: at most one system turn, then user and assistant in
turns, or nothing at all. Turns are written as one symbol each: the first letter
of the role (``x`` for any other role), in upper case when the text breaks off,
or ``d`` for a turn that must go.

Nodes of the lattice are pairs of (turns read, roles written so far), arcs are
edits with whole costs. The auction algorithm keeps a price for every node, never
more than the cost of the way from there to the end. It walks from an
origin along arcs that the prices just pay for, and where none does, it raises
the price of the last node and steps back. Origins are taken from the end of the
conversation, so a walk ends at the first node whose price is final.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 3, 4, 3, 3

#: Roles written so far: none, system only, up to a user turn, up to an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)

_AFTER = {
    (_START, "s"): _SYSTEM,
    (_START, "u"): _USER,
    (_SYSTEM, "u"): _USER,
    (_ASSISTANT, "u"): _USER,
    (_USER, "a"): _ASSISTANT,
}

#: The symbol behind the last turn.
_END = ""


class Step(NamedTuple):
    """What happens at one turn: initials of the edits, inserted roles, and the turn's new role."""

    edits: str
    inserted: str
    role: str  # "" for a deleted turn and for the end
    cost: int
    state: int


class _Arc(NamedTuple):
    edit: str
    cost: int
    state: int
    role: str
    reads: bool  # whether it leads behind the turn


def _arcs(state: int, symbol: str) -> list[_Arc]:
    """The edits possible at a node, in the order of their initials."""
    allowed = [(role, _AFTER[state, role]) for role in "sua" if (state, role) in _AFTER]
    free = [(role, after) for role, after in allowed if role != "s"]
    insert = [_Arc("I", INSERT, after, role, False) for role, after in free]
    if symbol == _END:
        return [_Arc("", 0, state, "", True)] * (state in (_START, _ASSISTANT)) + insert
    delete = _Arc("D", DELETE, state, "", True)
    if symbol == "d":
        return [delete, *insert]
    extra, role = BROKEN_OFF * symbol.isupper(), symbol.lower()
    keep = [_Arc("K", KEEP + extra, after, r, True) for r, after in allowed if r == role]
    return [delete, *insert, *keep, *(_Arc("R", REROLE + extra, after, r, True) for r, after in free)]


@lru_cache(maxsize=1 << 14)
def _settle(symbol: str, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[Step, ...]]:
    """Final prices of the nodes before a turn, from those behind it, and the step from each.

    Only differences between prices matter, and few occur, so results are kept.
    """
    arcs = [_arcs(state, symbol) for state in range(4)]
    # No edit costs less than nothing, so this pays for no arc too much.
    prices = [min(ahead)] * 4

    def through(arc: _Arc) -> int:
        return arc.cost + (ahead if arc.reads else prices)[arc.state]

    final = set()
    for origin in range(4):
        path = [origin]
        while path[-1] not in final:
            node = path[-1]
            best = min(arcs[node], key=through)
            if prices[node] < through(best):
                prices[node] = through(best)
                if len(path) > 1:
                    path.pop()
            elif best.reads:
                break
            else:
                path.append(best.state)
        final.update(path)

    steps = []
    for state in range(4):
        edits, inserted, cost, reads = "", "", 0, False
        while not reads:
            # Arcs that the prices just pay for lie on cheapest ways; the first has the least initial.
            arc = next(a for a in arcs[state] if through(a) == prices[state])
            edits, cost, state, reads = edits + arc.edit, cost + arc.cost, arc.state, arc.reads
            inserted += "" if reads else arc.role
        steps.append(Step(edits, inserted, arc.role, cost, state))
    lowest = min(prices)
    return tuple(p - lowest for p in prices), tuple(steps)


def cheapest_edits(symbols: str) -> list[Step]:
    """The step at each turn and one at the end; of equally cheap ones, the least string of initials.

    The time is in proportion to the number of turns.
    """
    prices, levels = (0, 0, 0, 0), []
    for symbol in [_END, *reversed(symbols)]:
        prices, steps = _settle(symbol, prices)
        levels.append(steps)
    way, state = [], _START
    for steps in reversed(levels):
        way.append(steps[state])
        state = way[-1].state
    return way
