"""Tables from JSON texts: fields named by path, and records whose keys differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datataller.functions.json import TYPES, fits, kind_of, parsed, value_at
from datataller.session import stored

Field = tuple[str, tuple[str, ...], str]
MOST_COLUMNS = 10_000


def json_fields(df: DataFrame, text: str, fields: list[Field], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row, one column per field of the JSON object in column
    ``text``, and ``error``.

    A field is its column's name, the path of keys to it and its type: ``bigint``,
    ``double``, ``boolean`` or ``string``.  Keys that are missing, null or out of reach
    give null.  A value of another type gives null and is named in ``error``, and the
    other fields keep their values.  Texts that hold no JSON object give only nulls and
    an error.  Each text is parsed once, whatever the number of fields.
    """
    if unknown := {wanted for _, _, wanted in fields} - set(TYPES):
        raise ValueError(f"unknown types {sorted(unknown)}; known are {', '.join(TYPES)}")
    source = F.col(text).cast("string")
    value = F.when(source.rlike(r"^[ \t\r\n]*\{"), parsed(source))
    rows = df.select(F.struct(*keep).alias("kept"), source.alias("source"), value.alias("value"))
    rows = rows.select("kept", "source", "value", *(
        value_at(F.col("value"), path).alias(f"at_{i}") for i, (_, path, _) in enumerate(fields)))
    rows = rows.select("*", *(kind_of(F.col(f"at_{i}")).alias(f"kind_{i}") for i in range(len(fields))))
    columns, misfits = [], []
    for i, (name, path, wanted) in enumerate(fields):
        right = fits(F.col(f"kind_{i}"), wanted)
        columns.append(F.when(right, F.try_variant_get(F.col(f"at_{i}"), "$", wanted)).alias(name))
        misfits.append(F.when(~right, F.lit(f"{'.'.join(path)} is no {wanted}")))
    wrong = F.concat_ws("; ", *misfits)
    error = (F.when(F.trim("source") == "", "empty text").when(F.col("source").isNull(), "no text")
             .when(F.col("value").isNull(), "no JSON object").when(wrong != "", wrong))
    return rows.select("kept.*", *columns, error.alias("error"))


def _column_type(kinds: list[str]) -> str:
    """The narrowest type that holds values of all these kinds."""
    kinds = set(kinds)
    if kinds == {"bigint", "double"}:
        return "double"
    return kinds.pop() if len(kinds) == 1 and "json" not in kinds else "string"


def _names(keys: list[str], taken: list[str]) -> list[str]:
    """A column name for each key.  Spark ignores case, so keys that differ only in case,
    or equal a column that is there already, get a number."""
    used, names = {name.lower() for name in taken}, []
    for key in keys:
        name, number = key, 1
        while name.lower() in used:
            number += 1
            name = f"{key}_{number}"
        used.add(name.lower())
        names.append(name)
    return names


def records_to_table(lists: DataFrame, list_id: str, text: str) -> DataFrame:
    """One row per record of JSON lists of objects, with a column for every key that
    occurs in any of them.

    ``lists`` has one JSON text per ``list_id``.  The result has ``list_id``, ``position``
    (from 0), and the keys' columns, in the order in which the records write them.  Whole
    numbers become ``bigint``, columns that also hold other numbers ``double``, and texts
    ``string``; a key with values of several kinds, objects or lists becomes ``string``
    with their JSON text.  A key that a record lacks, or has as null, is null there.

    A null or empty list gives no rows.  A text that is no list of objects fails the job,
    which names its ``list_id``: leaving it out would lose records.  All records are read
    to find the keys; only the keys reach the driver, at most 10,000.
    """
    source = F.col(text).cast("string")
    bad = F.raise_error(F.concat(F.lit("no list of JSON objects: "), F.coalesce(F.col(list_id).cast("string"), F.lit("null"))))
    elements = F.try_variant_get(parsed(source), "$", "array<variant>")
    read = lists.where(source.isNotNull()).select(
        F.col(list_id).alias("list"), F.coalesce(elements, bad.cast("array<variant>")).alias("elements"),
        F.from_json(source, "array<string>").alias("texts"))
    records = read.select("list", F.posexplode(F.arrays_zip("elements", "texts")).alias("position", "record"))
    record = F.try_variant_get(F.col("record.elements"), "$", "map<string,variant>")
    records = stored(records.select(
        "list", "position", F.col("record.elements").alias("record"), F.json_object_keys("record.texts").alias("keys"),
        F.when(record.isNull(), F.raise_error(F.concat(F.lit("no JSON object in list "), F.col("list").cast("string"))))
        .cast("boolean").alias("checked")), "records")

    values = records.select(F.posexplode("keys").alias("place", "key"), "record")
    one_key: Column = F.try_variant_get("record", "$", "map<string,variant>")[F.col("key")]
    found = values.groupBy("key").agg(F.max("place").alias("place"), F.count("*").alias("times"),
                                      F.collect_set(kind_of(one_key)).alias("kinds"))
    keys = found.limit(MOST_COLUMNS + 1).collect()
    if len(keys) > MOST_COLUMNS:
        raise ValueError(f"the records have more than {MOST_COLUMNS} different keys")
    keys.sort(key=lambda row: (row.place, -row.times, row.key))
    columns = []
    for row, name in zip(keys, _names([row.key for row in keys], [list_id, "position"])):
        value = value_at(F.col("record"), (row.key,))
        columns.append(F.try_variant_get(value, "$", _column_type(row.kinds)).alias(name))
    return records.select(F.col("list").alias(list_id), "position", *columns)
