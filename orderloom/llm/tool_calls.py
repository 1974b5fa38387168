"""Links the tool calls of chats to their results and writes them as canonical JSON.

Calls and results meet by conversation and call identifier in a hash join.  A
call that uses results of others comes after them.  Arguments are checked
against the tools' parameters.  Every call becomes one JSON line with sorted
keys and no spare blanks, so that equal calls are equal texts; a chat of any
length is spread over as many rows as it has calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from orderloom.functions.broadcast import bounded_broadcast
from orderloom.session import cut_lineage

#: What ``schema_of_variant`` says of a value, by the name that JSON schemas use.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT", "boolean": "BOOLEAN",
              "object": "OBJECT.*", "array": "ARRAY.*"}


def canonical(json: Column) -> Column:
    """JSON text with sorted keys and no blanks between values; null if it isn't valid."""
    return F.to_json(F.try_parse_json(json))


def _quoted(text: Column) -> Column:
    """A text as a JSON string, or ``null``."""
    return F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", "")


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that need no other, else one more than the last step they need.

    One round for each step of the longest chain.  Calls that need a missing
    call, or each other in a circle, get no row.
    """
    needs = cut_lineage(calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct())
    done = cut_lineage(calls.join(needs, ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id", F.lit(0).alias("step")).distinct())
    last, step = done, 0
    while not (needs.isEmpty() or last.isEmpty()):
        step += 1
        met = last.select("conv_id", F.col("call_id").alias("need"))
        left = cut_lineage(needs.join(met, ["conv_id", "need"], "left_anti"))
        last = cut_lineage(needs.select("conv_id", "call_id").distinct().join(left, ["conv_id", "call_id"], "left_anti")
                           .withColumn("step", F.lit(step)))
        done, needs = done.union(last), left
    return done


def argument_faults(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """(conv_id, call_id, faults) for calls whose arguments lack a parameter or have one of the wrong type.

    ``parameters`` has tool, name, type (a key of ``JSON_TYPES``) and required.
    """
    types = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    value = F.expr("try_variant_get(try_parse_json(arguments), '$', 'map<string,variant>')[name]")
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    fault = (F.when(kind == "VOID", F.when(F.col("required"), F.concat(F.lit("missing "), "name")))
             .when(~F.regexp_like(kind, F.concat(F.lit("^("), types[F.col("type")], F.lit(")$"))), F.concat("name", F.lit(" isn't "), "type")))
    return (calls.select("conv_id", "call_id", "tool", "arguments").join(bounded_broadcast(parameters), "tool")
            .withColumn("fault", fault).where("fault is not null")
            .groupBy("conv_id", "call_id").agg(F.array_sort(F.collect_set("fault")).alias("faults")))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call: conv_id, turn, call_id, step, status and ``line``, the canonical JSON of call and result.

    ``calls`` has conv_id, turn, call_id, tool, arguments (JSON text) and needs
    (an array of call ids or null); ``results`` has conv_id, call_id and
    content.  Sorted by step, then turn, the calls of a chat are in an order
    that can be run.  Status is the first that applies of: unknown tool, bad
    arguments, unordered (needs a missing call or itself), no result, ok.  An
    identifier that occurs again in a chat keeps its first call (by turn, tool
    and arguments) and its first result (by content).  Calls without an
    identifier are left out.
    """
    calls = cut_lineage(calls.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "tool", "arguments", "needs")).alias("_first")).select("conv_id", "call_id", "_first.*"))
    results = results.groupBy("conv_id", "call_id").agg(F.min(F.struct(F.col("content").isNull().alias("_none"), "content")).alias("_result"))
    tools = parameters.select("tool").distinct().withColumn("_known", F.lit(True))
    key = ["conv_id", "call_id"]
    linked = (calls.join(results, key, "left").join(call_steps(calls), key, "left").join(argument_faults(calls, parameters), key, "left")
              .join(bounded_broadcast(tools), "tool", "left"))
    status = (F.when(F.col("_known").isNull(), "unknown tool")
              .when(canonical(F.col("arguments")).isNull() | F.col("faults").isNotNull(), "bad arguments")
              .when(F.col("step").isNull(), "unordered").when(F.col("_result").isNull(), "no result").otherwise("ok"))
    line = F.concat(F.lit('{"arguments":'), F.coalesce(canonical(F.col("arguments")), _quoted(F.col("arguments"))), F.lit(',"id":'), _quoted(F.col("call_id")),
                    F.lit(',"result":'), _quoted(F.col("_result.content")), F.lit(',"tool":'), _quoted(F.col("tool")), F.lit("}"))
    return linked.select("conv_id", "turn", "call_id", "step", status.alias("status"), "faults", line.alias("line"))
