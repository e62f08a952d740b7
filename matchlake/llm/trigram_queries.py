"""What three-letter sequences a text must hold for a pattern to match it.

A query is a list of alternatives, each a set of trigrams that must all be
present (in lower case). ``None`` means that the pattern has no such need and
every text has to be searched.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

Query = list[frozenset[str]] | None
#: More spellings of one stretch than this are not told apart.
MOST = 24


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return b if a is None else a
    return list(dict.fromkeys(x | y for x, y in product(a, b)))


def _of_spellings(spellings: list[str]) -> Query:
    found = [frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in spellings]
    return None if not all(found) else list(dict.fromkeys(found))


def _spellings(kind, value) -> list[str] | None:
    """All texts that one simple part of a pattern can match, if few."""
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    return None


def _walk(parts) -> tuple[list[str] | None, Query]:
    """A part's spellings if it has few, and its query otherwise."""
    run, query, whole = [""], None, True
    for kind, value in parts:
        own, inner = _spellings(kind, value), None
        if kind is op.SUBPATTERN:
            own, inner = _walk(value[-1])
        elif kind is op.BRANCH:
            found = [_walk(branch) for branch in value[1]]
            if all(s is not None for s, _ in found):
                own = [x for s, _ in found for x in s]
            else:
                each = [q if s is None else _of_spellings(s) for s, q in found]
                inner = None if None in each else [x for q in each for x in q]
        elif kind is op.MAX_REPEAT:
            least, most, body = value
            spelled, inner = _walk(body)
            if spelled is not None and (least, most) == (0, 1):
                own = ["", *spelled]
            elif spelled is not None and least:
                inner = _of_spellings(spelled)
            inner = inner if least else None
        if own is not None and len(run) * len(own) <= MOST:
            run = [a + b for a in run for b in own]
            continue
        query, whole = _both(_both(query, _of_spellings(run)), inner), False
        run = own or [""]
    return (run, None) if whole else (None, _both(query, _of_spellings(run)))


def trigram_query(pattern: str) -> Query:
    spellings, query = _walk(_parser.parse(pattern))
    return query if spellings is None else _of_spellings(spellings)
