"""Tool calls: linking, order, validation and canonical JSON. All chats are made up."""

from __future__ import annotations

import json
import random

from ledgerline.llm.tool_calls import call_steps, link_tool_calls

SCHEMA = ("conv_id long, turn int, role string, text string, "
          "tool_calls array<struct<id: string, tool: string, arguments: string, after: string>>, tool_call_id string")
TOOLS = {"add": {"a": ("number", True), "b": ("integer", True), "note": ("string", False)}, "now": {}}


def test_links_validates_and_orders(spark):
    rows = [
        (1, 0, "user", "sum?", None, None),
        (1, 1, "assistant", None, [("y", "add", '{"b": 2, "a": {"x": 1}}', "x"), ("x", "add", '{ "b":2,"a":1.50 }', None)], None),
        (1, 2, "tool", "3.5", None, "x"),
        (1, 3, "tool", "late", None, "x"),
        (1, 4, "tool", 'who "asked"?', None, "z"),
        (2, 0, "assistant", "", [("x", "now", "{}", "gone"), ("w", "now", '{"tz": 1}', None), ("v", "add", "{bad", None),
                                 ("u", "rm", "[1]", None), ("t", "rm", "{}", None), (None, "now", "{}", None)], None),
        (None, 0, "assistant", "", [("x", "now", "{}", None)], None),
    ]
    frame = spark.createDataFrame(rows + rows[1:3], SCHEMA).selectExpr("*", "1 as step", "2 as parsed")
    found = link_tool_calls(frame, TOOLS).collect()
    assert [(r.conv_id, r.call_id, r.step, r.status, r.faults) for r in found] == [
        (1, "z", None, "orphan", []),
        (1, "x", 0, "answered", []),
        (1, "y", 1, "unanswered", ["a: not number"]),
        (2, "t", 0, "unanswered", ["unknown tool"]),
        (2, "u", 0, "unanswered", ["not a JSON object"]),
        (2, "v", 0, "unanswered", ["not a JSON object"]),
        (2, "w", 0, "unanswered", ["tz: unknown"]),
        (2, "x", 0, "unanswered", []),
    ]
    assert found[1].json == '{"arguments":{"a":1.5,"b":2},"id":"x","result":"3.5","tool":"add"}'
    assert json.loads(found[5].json)["arguments"] == "{bad"
    assert found[0].json == '{"arguments":null,"id":"z","result":"who \\"asked\\"?","tool":null}'


def test_steps_of_long_chains_forks_and_circles(spark):
    calls = [(1, f"c{i}", f"c{i - 1}") for i in range(100)] + [(1, f"f{i}", "c50") for i in range(20)]
    calls += [(2, "a", "b"), (2, "b", "a"), (2, "c", "a"), (2, "d", "d"), (2, "e", None)]
    found = {(r.conv_id, r.call_id): r.step
             for r in call_steps(spark.createDataFrame(calls, "conv_id long, call_id string, after string")).collect()}
    expected = {(1, f"c{i}"): i for i in range(100)} | {(1, f"f{i}"): 51 for i in range(20)}
    assert found == expected | {(2, c): None for c in "abcd"} | {(2, "e"): 0}


def test_empty_table(spark):
    assert link_tool_calls(spark.createDataFrame([], SCHEMA), TOOLS).count() == 0


def test_whole_arguments_and_integers(spark):
    given = ['{"a": 1, "b": 5.0}', '{"a": 1, "b": 12345678901234567890}', '{"a": 1, "b": 5.5}', '{"a": 1, "b": 2} and more',
             '{"a": 1, "b": "5"}', '{"a": 1, "b": 1e2}']
    calls = [(f"c{i}", "add", text, None) for i, text in enumerate(given)]
    found = link_tool_calls(spark.createDataFrame([(1, 1, "assistant", "", calls, None)], SCHEMA), TOOLS).collect()
    assert [r.faults for r in found] == [[], [], ["b: not integer"], ["not a JSON object"], ["b: not integer"], []]
    assert json.loads(found[3].json)["arguments"] == given[3]


def test_links_match_a_plain_version(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(12):
        for turn in range(10):
            if turn % 2:
                rows.append((conv, turn, "tool", f"r{turn}", None, f"c{rng.randrange(8)}"))
            else:
                calls = [(f"c{rng.randrange(8)}", "now", "{}", rng.choice([None, f"c{rng.randrange(8)}"])) for _ in range(2)]
                rows.append((conv, turn, "assistant", "", calls, None))
    expected = {}
    for conv in range(12):
        calls, results = {}, {}
        for _, turn, _, text, made, answers in (r for r in rows if r[0] == conv):
            for call, _, _, after in sorted(made or [], key=lambda c: (c[0], c[3] is not None, c[3])):
                calls.setdefault(call, (turn, after))
            if answers:
                results.setdefault(answers, text)
        for call in calls.keys() | results.keys():
            step, at = (0, call) if call in calls else (None, None)
            while at and calls[at][1] in calls:
                step, at = step + 1, calls[at][1]
                if step > len(calls):
                    step, at = None, None
            expected[conv, call] = (step, results.get(call), call in calls)
    found = link_tool_calls(spark.createDataFrame(rows, SCHEMA), TOOLS).collect()
    assert {(r.conv_id, r.call_id): (r.step, json.loads(r.json).get("result"), r.status != "orphan")
            for r in found} == expected
