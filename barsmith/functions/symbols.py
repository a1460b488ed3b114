"""Symbol spellings.

A requested symbol is upper-cased but never trimmed, because the vendor and the
stored layers key on the exact string: ``" ABC"`` and ``"ABC"`` are different
series. A watchlist entry is a human-typed name, so it is trimmed of white space
and upper-cased before it names a symbol.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a typed symbol: the code points Python's
# str.strip() treats as space (tab to carriage return, the four information
# separators, space, next line, no-break space, ogham space, the en quad to
# hair space range, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space).
WHITE_SPACE_CODE_POINTS = (
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
    8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
    8232, 8233, 8239, 8287, 12288,
)
WHITE_SPACE = "".join(f"\\x{{{c:X}}}" for c in WHITE_SPACE_CODE_POINTS)
_SURROUNDING_SPACE = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"


def requested_symbol(col: Column | str) -> Column:
    """The symbol a request names: upper-cased, not trimmed."""
    return F.upper(F.col(col) if isinstance(col, str) else col)


def clean_symbol(col: Column | str) -> Column:
    """A typed symbol with surrounding white space removed, then upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, _SURROUNDING_SPACE, ""))


def symbol_argument(symbol: str) -> str:
    """A symbol passed to a query: upper-cased, not trimmed, matched exactly."""
    return symbol.upper()


def duckdb_clean_symbol(column: str) -> str:
    """The same cleaning as :func:`clean_symbol`, as a DuckDB SQL expression."""
    chars = " || ".join(f"chr({c})" for c in WHITE_SPACE_CODE_POINTS)
    return f"upper(trim({column}, {chars}))"
