"""Tool calls in chat transcripts: linked, ordered, validated and written canonically.

Everything runs as DataFrame operations. Arguments are parsed into VARIANT
values, whose object keys are sorted, so that writing them gives canonical
JSON: sorted keys, no white space and one way to write each text. A number
keeps its kind: 100 and 1e2 stay apart, as 100 and 100.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json_fields import parse_json
from ledgerline.llm.tables import stored

# Variant kinds that satisfy a parameter's type.
KINDS = {
    "string": ["STRING"],
    "integer": ["BIGINT", "DECIMAL", "DOUBLE"],  # without a fraction
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}

# {tool: {parameter: (type, required)}}
Schemas = dict[str, dict[str, tuple[str, bool]]]


def _kind(value: str) -> Column:
    """A variant's kind without its details, such as DECIMAL for DECIMAL(3,1)."""
    return F.regexp_extract(F.schema_of_variant(F.expr(value)), "^[A-Z]+", 0)


def _faults_of_tool(parameters: dict[str, tuple[str, bool]]) -> Column:
    faults = []
    for name, (kind, required) in sorted(parameters.items()):
        path = name.replace("\\", "\\\\").replace("'", "\\'")
        value = f"try_variant_get(parsed, \"$['{path}']\", 'variant')"
        fits = _kind(value).isin(KINDS[kind])
        if kind == "integer":
            fits = fits & F.expr(f"try_variant_get({value}, '$', 'string')").rlike(r"^-?[0-9]+(\.0*)?$")
        given = F.array_contains(F.json_object_keys("arguments"), name)
        faults.append(F.when(given & ~F.coalesce(fits, F.lit(False)), F.lit(f"{name}: not {kind}")))
        if required:
            faults.append(F.when(~given, F.lit(f"{name}: missing")))
    unknown = F.array_except(F.json_object_keys("arguments"), F.array(*map(F.lit, parameters)).cast("array<string>"))
    return F.concat(F.array_compact(F.array(*faults).cast("array<string>")),
                    F.transform(F.array_sort(unknown), lambda name: F.concat(name, F.lit(": unknown"))))


def argument_faults(schemas: Schemas) -> Column:
    """What is wrong with ``arguments`` (also given ``parsed``) for the call's ``tool``."""
    faults = F.when(F.col("parsed").isNull() | (_kind("parsed") != "OBJECT"), F.array(F.lit("not a JSON object")))
    for tool, parameters in sorted(schemas.items()):
        faults = faults.when(F.col("tool") == tool, _faults_of_tool(parameters))
    return faults.otherwise(F.array(F.lit("unknown tool")))


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of ``calls(conv_id, call_id, after)``.

    ``after`` names the call whose result a call needs. The step counts the
    calls before it, so ascending steps are a topological order. Calls that
    wait for each other in a circle get no step. Pointers double in every
    round, so the rounds grow with the logarithm of the longest chain.
    """
    calls = stored(calls.select("conv_id", "call_id", "after"), "calls")
    ids = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("there"))
    state = stored(calls.join(ids, ["conv_id", "after"], "left").select(
        "conv_id", "call_id", F.when(F.col("there") == 1, F.col("after")).alias("up"),
        F.coalesce("there", F.lit(0)).cast("long").alias("step")), "call-steps")
    longest = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length()):
        if state.where("up is not null").isEmpty():
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        state = stored(state.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")),
            "call-steps")
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per tool call of ``messages``, with its result, in topological order.

    ``messages`` has conv_id, turn, role, text, tool_calls (an array of
    structs id, tool, arguments, after) and tool_call_id, which names the call
    that a message of role ``tool`` answers. Returned are conv_id, step, turn,
    call_id, tool, status, faults and json, ordered by conversation, step, turn
    and id; calls in a circle come first, without a step.

    ``status`` is ``answered``, ``unanswered``, or ``orphan`` for a result
    without a call. If an id repeats in a conversation, its first call and first
    result count. Rows without a conversation or id are left out. ``json`` is the
    canonical record of call and result; arguments that do not parse are kept in
    it as text.
    """
    calls = (messages.where("conv_id is not null").select("conv_id", "turn", F.inline("tool_calls"))
             .where("id is not null").groupBy("conv_id", F.col("id").alias("call_id"))
             .agg(F.min(F.struct("turn", "tool", "arguments", "after")).alias("call")))
    calls = stored(calls.select("conv_id", "call_id", "call.*"), "tool-calls")
    results = (messages.where("role = 'tool' and conv_id is not null and tool_call_id is not null")
               .groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
               .agg(F.min(F.struct("turn", "text")).alias("result"))
               .select("conv_id", "call_id", F.col("result.turn").alias("result_turn"), F.col("result.text").alias("result"),
                       F.lit(True).alias("answered")))
    linked = (calls.withColumn("called", F.lit(True)).join(call_steps(calls), ["conv_id", "call_id"])
              .join(results, ["conv_id", "call_id"], "full")
              .withColumn("parsed", parse_json(F.col("arguments"))))
    status = F.when(F.col("called").isNull(), "orphan").when(F.col("answered"), "answered").otherwise("unanswered")
    faults = F.when(F.col("called"), argument_faults(schemas)).otherwise(F.array().cast("array<string>"))
    record = F.expr("""to_json(to_variant_object(named_struct(
        'arguments', coalesce(parsed, cast(arguments as variant)), 'id', call_id, 'result', result,
        'tool', tool)))""")
    return (linked.select("conv_id", "step", F.coalesce("turn", "result_turn").alias("turn"), "call_id", "tool",
                          status.alias("status"), faults.alias("faults"), record.alias("json"))
            .orderBy("conv_id", "step", "turn", "call_id"))
