"""Text expressions: trimming, code decoding and stray-space tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(c)


def rtrim_length(c: Column) -> Column:
    """Length in characters ignoring trailing spaces; numbers are measured as text."""
    return F.length(F.rtrim(c.cast("string")))


def has_edge_spaces(c: Column) -> Column:
    """True when the text begins or ends with a space (U+0020).  NULL stays NULL."""
    return c.startswith(" ") | c.endswith(" ")


def concat_nullable(*parts: Column) -> Column:
    """Concatenate, treating NULL parts as empty text (never NULL overall)."""
    return F.concat(*[F.coalesce(p, F.lit("")) for p in parts])


def decode(
    c: Column,
    mapping: Mapping[str, Iterable[str] | str],
    default: str = "n/a",
) -> Column:
    """Map a code to a label after trimming spaces and upper-casing it.

    ``mapping`` goes from label to one code or a list of codes.  Anything
    else, NULL and blanks included, becomes ``default``.
    """
    key = F.upper(F.trim(c))
    expr = None
    for label, codes in mapping.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        cond = key.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
