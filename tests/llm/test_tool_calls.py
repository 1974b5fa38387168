import json

from orderloom.llm import tool_calls

CALLS = "conv_id bigint, turn bigint, call_id string, tool string, arguments string, needs array<string>, step string"
RESULTS = "conv_id bigint, call_id string, content string"
PARAMETERS = [("add", "a", "integer", True), ("add", "b", "number", False), ("note", "text", "string", True)]


def link(spark, calls, results):
    parameters = spark.createDataFrame(PARAMETERS, "tool string, name string, type string, required boolean")
    rows = tool_calls.link_tool_calls(spark.createDataFrame([(*c, "other") for c in calls], CALLS), spark.createDataFrame(results, RESULTS), parameters)
    return {(r.conv_id, r.call_id): r for r in rows.collect()}


def test_calls_are_linked_ordered_and_checked(spark):
    """The calls and results are made up for the test."""
    found = link(spark, [
        (1, 0, "x", "add", '{ "b": 1.50, "a": 2 }', ["y"]), (1, 1, "y", "add", '{"a": 1}', []), (1, 2, "z", "note", '{"text": "é\\n\\"q\\""}', ["x", "y"]),
        (1, 2, "z", "note", '{"text": "é\\n\\"q\\""}', ["x", "y"]), (2, 0, "x", "add", '{"a": "1"}', None), (2, 1, "y", "add", "{}", None),
        (2, 2, "z", "add", "{cut off", None), (3, 0, "x", "note", '{"text": "t"}', ["y"]), (3, 1, "y", "note", '{"text": "t"}', ["x"]),
        (4, 0, "x", "other", "{}", None), (4, 0, "w", "note", '{"text": "t"}', ["gone"]), (4, 0, None, "note", "{}", None), (5, 0, "x", "add", None, None),
        (5, 1, "y", "note", '{"text": ""}', None)],
        [(1, "x", "3.5"), (1, "y", "a\tb"), (1, "z", None), (1, "z", "[done]"), (9, "x", "of no call")])
    assert {k: (r.step, r.status) for k, r in found.items()} == {
        (1, "x"): (1, "ok"), (1, "y"): (0, "ok"), (1, "z"): (2, "ok"), (2, "x"): (0, "bad arguments"), (2, "y"): (0, "bad arguments"),
        (2, "z"): (0, "bad arguments"), (3, "x"): (None, "unordered"), (3, "y"): (None, "unordered"), (4, "x"): (0, "unknown tool"),
        (4, "w"): (None, "unordered"), (5, "x"): (0, "bad arguments"), (5, "y"): (0, "no result")}
    assert found[2, "x"].faults == ["a isn't integer"] and found[2, "y"].faults == ["missing a"]
    assert found[1, "x"].line == '{"arguments":{"a":2,"b":1.5},"id":"x","result":"3.5","tool":"add"}'
    assert json.loads(found[1, "z"].line) == {"arguments": {"text": 'é\n"q"'}, "id": "z", "result": "[done]", "tool": "note"}
    for row in found.values():
        assert list(json.loads(row.line)) == ["arguments", "id", "result", "tool"]


def test_no_calls(spark):
    assert link(spark, [], []) == {}
