"""JSON texts as VARIANT values, read by path and checked against the wanted type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A parsed text is held in a list before this mark, so that nothing can follow it unnoticed.
END_MARK = "end of text 7c1f2e"
NUMBER = "^(?:BIGINT|DECIMAL|DOUBLE|FLOAT)"
TYPES = ("bigint", "double", "boolean", "string")


def parsed(text: Column) -> Column:
    """The VARIANT value of a JSON text; null where it is null, empty or malformed.

    More text after the value makes it malformed, and so does an object with the same
    key twice, as nothing tells which of its values counts.
    """
    held = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    alone = F.try_variant_get(held, "$[1]", "string") == END_MARK
    return F.when(alone, F.try_variant_get(held, "$[0]", "variant"))


def value_at(value: Column, keys: tuple[str, ...]) -> Column:
    """The VARIANT under a path of keys, each matched exactly; null where it leads nowhere."""
    def step(inner: Column, key: str) -> Column:
        if not key or set(key) & set("'?"):  # no path can spell these
            return F.try_variant_get(inner, "$", "map<string,variant>")[key]
        return F.try_variant_get(inner, f"$['{key}']", "variant")

    return reduce(step, keys, value)


def kind_of(value: Column) -> Column:
    """``bigint`` (whole numbers in its range, however written), ``double``, ``boolean``,
    ``string`` or ``json`` (an object or a list); null for JSON null and missing values."""
    kind, whole = F.schema_of_variant(value), F.try_variant_get(value, "$", "bigint")
    # Decimals print without trailing zeros.  Larger and smaller numbers are doubles.
    is_whole = F.when(kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "string") == whole.cast("string")
                      ).otherwise(F.try_variant_get(value, "$", "double") == whole.cast("double"))
    return (F.when(kind == "VOID", F.lit(None))
            .when(kind == "BIGINT", "bigint")
            .when(kind.rlike(NUMBER), F.when(is_whole, "bigint").otherwise("double"))
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.isNotNull(), "json"))


def fits(kind: Column, wanted: str) -> Column:
    """Whether a value of this kind can be given as the wanted type without change."""
    return kind.isin("bigint", "double") if wanted == "double" else kind == wanted
