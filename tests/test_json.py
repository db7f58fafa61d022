"""JSON fields and records against results written by hand; all texts are made up for the test."""

import pytest

from datataller.operators.json import json_fields, records_to_table

FIELDS = [("whole", ("n",), "bigint"), ("number", ("n",), "double"), ("word", ("in", "w"), "string"),
          ("flag", ("odd key's?",), "boolean")]


def test_fields_by_path(spark):
    cases = [
        ('{"n": 3, "in": {"w": "é"}, "odd key\'s?": true}', (3, 3.0, "é", True), False),
        ('{"n": 3.0, "in": {"W": "x"}}', (3, 3.0, None, None), False),
        ('{"n": 1e3, "in": null}', (1000, 1000.0, None, None), False),
        ('{"n": 3.5, "in": [1]}', (None, 3.5, None, None), True),
        ('{"n": 1e-30}', (None, 1e-30, None, None), True),
        ('{"n": 9223372036854775807}', (9223372036854775807, 9223372036854775807.0, None, None), False),
        ('{"n": 9223372036854775808}', (None, 9223372036854775808.0, None, None), True),
        ('{"n": "3", "in": {"w": 5}, "odd key\'s?": "true"}', (None, None, None, None), True),
        ('{"n": null}', (None, None, None, None), False), ("{}", (None, None, None, None), False),
        *((text, (None, None, None, None), True) for text in (
            None, "", "  ", "[1]", "5", '"{}"', '{"n": 1', '{"n": 1} x', '{"n": 1}]', '{"n": 1},{"n": 2}', "{'n': 1}"))]
    df = spark.createDataFrame([(i, text, 7) for i, (text, _, _) in enumerate(cases)], "id int, body string, at_0 int")
    for row in json_fields(df, "body", FIELDS, ["id", "at_0"]).collect():
        text, values, wrong = cases[row.id]
        assert (row[2:6], row.error is not None, row.at_0) == (values, wrong, 7), text
    assert json_fields(df.where("false"), "body", FIELDS, ["id"]).count() == 0
    with pytest.raises(ValueError):
        json_fields(df, "body", [("a", ("a",), "date")], ["id"])


def test_records_whose_keys_differ(spark):
    rows = [(1, '[{"b": 1, "a": "x"}, {"b": 2.5, "a": null, "mixed": 3}, {}]'), (2, "[]"), (3, None),
            (4, '[{"mixed": {"z": [1]}, "List": true, "B": 7, "rare": 123456789012}]')]
    found = records_to_table(spark.createDataFrame(rows, "list int, text string"), "list", "text")
    assert dict(found.dtypes) == {"list": "int", "position": "int", "b": "double", "a": "string", "mixed": "string",
                                  "List_2": "boolean", "B_2": "bigint", "rare": "bigint"}
    columns = ["list", "position", "b", "a", "mixed", "List_2", "B_2", "rare"]
    assert sorted(map(tuple, found.select(columns).collect())) == [
        (1, 0, 1.0, "x", None, None, None, None), (1, 1, 2.5, None, "3", None, None, None), (1, 2, *[None] * 6),
        (4, 0, None, None, '{"z":[1]}', True, 7, 123456789012)]


def test_columns_keep_the_order_of_the_records(spark):
    rows = [(1, '[{"z": 1, "m": 2}, {"z": 1, "k": 0, "m": 2, "a": 3}]')]
    assert records_to_table(spark.createDataFrame(rows, "id int, text string"), "id", "text").columns == [
        "id", "position", "z", "k", "m", "a"]


@pytest.mark.parametrize("text", ['{"a": 1}', "[1]", '[{"a": 1}', "x", '[{"a": 1}, null]'])
def test_lists_that_hold_no_records_fail(spark, text):
    with pytest.raises(Exception, match="77"):
        records_to_table(spark.createDataFrame([(77, text)], "id int, text string"), "id", "text").collect()
