"""Text expressions: word tokens, month labels and light normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, numbers or
# underscores.  Java's \w is ASCII-only, so the classes are spelled out.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Spanish month names in calendar order, as billing labels write them.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
               "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre"]


def tokens(text: Column | str) -> Column:
    """Array of the lower-cased word tokens of ``text`` in order; NULL text
    gives an empty array."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"))


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only the blank)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def name_key(c: str) -> Column:
    """Grouping key of a free-typed name: outer white space removed,
    inner runs of white space made one blank, lower case."""
    return F.lower(F.regexp_replace(strip_outer_space(c), r"\s+", " "))


def month_ordinal(label: Column | str) -> Column:
    """Calendar number 1..12 of a Spanish month label, ignoring case and outer
    white space; NULL for anything else."""
    names = F.array(*[F.lit(m.lower()) for m in MONTH_NAMES])
    pos = F.array_position(names, F.lower(strip_outer_space(label)))
    return F.when(pos > 0, pos.cast("int"))


def is_exact_month_label(label: Column | str) -> Column:
    """True when ``label`` is exactly one of the capitalised month names."""
    label = F.col(label) if isinstance(label, str) else label
    return F.coalesce(label.isin(*MONTH_NAMES), F.lit(False))
