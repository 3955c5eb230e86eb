"""What a text must contain for a regular expression to match, as a query on trigrams.

The pattern is read piece by piece.  Pieces with few possible strings are
joined up; where anything may follow, what has been joined becomes a clause:
one of these strings must occur.  A string is looked for by trigrams that
cover it side by side.
"""

from __future__ import annotations

from itertools import product
from re import _constants as kind
from re import _parser as parser

#: Strings that a piece may stand for before it counts as anything.
MOST_STRINGS = 24

#: All clauses must hold; a clause holds if all trigrams of one of its alternatives occur.
Query = list[list[frozenset[str]]]


def _strings(tokens, clauses: list[set[str]]) -> set[str] | None:
    """All strings that the pieces match, or None after adding what they require to ``clauses``."""
    joined, exact = {""}, True

    def require() -> None:
        if joined and min(map(len, joined)) >= 3:
            clauses.append(set(joined))

    for op, value in tokens:
        options: set[str] | None = None
        if op is kind.LITERAL:
            options = {chr(value).lower()}
        elif op is kind.SUBPATTERN:
            options = _strings(value[3], clauses)
        elif op is kind.BRANCH:
            found = [_strings(branch, []) for branch in value[1]]
            options = None if None in found else set().union(*found)
        elif op in (kind.MAX_REPEAT, kind.MIN_REPEAT):
            least, most, repeated = value
            inner = _strings(repeated, clauses if least else [])
            if inner is not None and most <= 2:
                options = {"".join(p) for n in range(least, most + 1) for p in product(inner, repeat=n)}
        elif op is kind.IN and all(o is kind.LITERAL for o, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif op is kind.AT:
            continue
        if options is not None and len(joined) * len(options) <= MOST_STRINGS:
            joined = {a + b for a in joined for b in options}
        else:
            require()
            joined, exact = options if options is not None and len(options) <= MOST_STRINGS else {""}, False
    if exact:
        return joined
    require()
    return None


def trigram_query(pattern: str) -> Query:
    """The clauses of a pattern, in lower case; none if a match needs no trigram."""
    clauses: list[set[str]] = []
    whole = _strings(parser.parse(pattern), clauses)
    if whole and min(map(len, whole)) >= 3:
        clauses.append(whole)
    return [[frozenset(s[i:i + 3] for i in (*range(0, len(s) - 2, 3), len(s) - 3)) for s in sorted(clause)]
            for clause in clauses]
