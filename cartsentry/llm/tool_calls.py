"""Chat formatting: tool calls linked with their results, in an order that respects what they use.

A message with a ``call_id`` is a tool call if its role is ``assistant`` and a result if it is ``tool``.
Calls and results meet in a join on conversation and id. An argument ``"$id"`` uses the result of
another call of the conversation, which must then come first: a call's ``level`` is one more than the
highest level among the calls it uses. Arguments are checked against the tool's parameters, and every
message becomes one line of canonical JSON: keys in order, no spaces.

The output has one row per message, so a conversation of any length is never gathered in one place.

Results for unusual rows: a call without a result, or a result without a call, keeps its line with
``linked`` false; of several results for a call the first by turn counts, and the others are unlinked;
calls that use each other in a circle, or an unknown id, have no level and come last in their turn;
arguments that are NULL or no JSON object are invalid and written as null. Repeated rows count once.
Other columns are never read, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsentry.session import cut_lineage

_KEY = ["conv_id", "call_id"]


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level), found by removing the calls that wait for nothing, again and again."""
    uses = cut_lineage(
        calls.select(*_KEY, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"\\]+)"'), 1))).alias("used")))
    waiting = uses.select(*_KEY).distinct()
    placed = cut_lineage(calls.select(*_KEY).distinct().join(waiting, _KEY, "left_anti").withColumn("level", F.lit(0)))
    level, done = 0, placed
    while True:
        level += 1
        # An edge is settled once the used call is placed; a call is free when all its edges are.
        left = uses.join(done.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_semi")
        total = uses.groupBy(*_KEY).count()
        free = (left.groupBy(*_KEY).agg(F.count("*").alias("settled")).join(total, _KEY)
                .where("settled = count").select(*_KEY).join(done, _KEY, "left_anti").withColumn("level", F.lit(level)))
        free = cut_lineage(free)
        if free.isEmpty():
            return done
        done = done.unionByName(free)


def _faults(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Adds ``fault``: the first reason why the arguments don't fit the tool, or NULL."""
    calls = calls.join(tools.select("tool", "parameters"), "tool", "left")
    return calls.withColumn("fault", F.expr("""
        CASE WHEN parameters IS NULL THEN 'unknown tool'
             WHEN given IS NULL THEN 'not an object'
             WHEN exists(parameters, p -> p.required AND NOT map_contains_key(given, p.name)) THEN 'missing argument'
             WHEN exists(map_keys(given), k -> NOT exists(parameters, p -> p.name = k)) THEN 'unknown argument'
             WHEN exists(parameters, p -> map_contains_key(given, p.name) AND p.type != given[p.name]
                         AND NOT coalesce(uses[p.name], false)) THEN 'wrong type'
        END"""))


def format_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """(conv_id, turn, level, call_id, line, linked, fault) for rows of (conv_id, turn, role, text, call_id,
    tool, arguments), sorted by conversation, turn and level.

    ``tools`` has one row per tool with its ``parameters``: name, type (``number``, ``string``, ``boolean``,
    ``array`` or ``object``) and whether it is required.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments").distinct()
    is_call = F.col("call_id").isNotNull() & (F.col("role") == "assistant")
    is_result = F.col("call_id").isNotNull() & (F.col("role") == "tool")
    calls = cut_lineage(rows.where(is_call))
    results = rows.where(is_result)
    first = results.groupBy(*_KEY).agg(F.min(F.struct("turn", "text")).alias("answer"))

    parsed = calls.withColumn("value", F.try_parse_json("arguments")).withColumn(
        "members", F.expr("if(schema_of_variant(value) LIKE 'OBJECT%', try_variant_get(value, '$', 'map<string,variant>'), NULL)"))
    parsed = parsed.withColumn("given", F.expr("""transform_values(members, (k, v) -> CASE
        WHEN schema_of_variant(v) IN ('BIGINT', 'DOUBLE') OR schema_of_variant(v) LIKE 'DECIMAL%' THEN 'number'
        WHEN schema_of_variant(v) LIKE 'ARRAY%' THEN 'array' WHEN schema_of_variant(v) LIKE 'OBJECT%' THEN 'object'
        ELSE lower(schema_of_variant(v)) END)""")).withColumn(
        "uses", F.expr("transform_values(members, (k, v) -> to_json(v) LIKE '\"$%')"))
    linked = (_faults(parsed, tools).join(_levels(calls), _KEY, "left").join(first, _KEY, "left"))
    call_lines = linked.select(
        "conv_id", "turn", "level", "call_id",
        F.to_json(F.struct(F.expr("if(members IS NULL, NULL, value)").alias("arguments"), F.col("call_id").alias("id"),
                           F.col("answer.text").alias("result"), "role", "text", "tool"),
                  {"ignoreNullFields": "false"}).alias("line"),
        F.col("answer").isNotNull().alias("linked"), "fault")

    # A result that its call has taken up needs no line of its own.
    taken = calls.select(*_KEY).distinct().join(first, _KEY).select(*_KEY, "answer.turn", F.col("answer.text").alias("said"))
    spare = results.join(taken, [results[c] == taken[c] for c in (*_KEY, "turn")] + [results["text"].eqNullSafe(taken["said"])], "left_anti")
    plain = rows.where(~F.coalesce(is_call | is_result, F.lit(False))).withColumn("linked", F.lit(True)).unionByName(
        spare.withColumn("linked", F.lit(False)))
    plain_lines = plain.select(
        "conv_id", "turn", F.lit(None).cast("int").alias("level"), "call_id",
        F.when(F.col("call_id").isNull(), F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})).otherwise(
            F.to_json(F.struct(F.col("call_id").alias("id"), "role", "text"), {"ignoreNullFields": "false"})).alias("line"),
        "linked", F.lit(None).cast("string").alias("fault"))
    order = ["conv_id", "turn", F.col("level").asc_nulls_last(), "call_id", "line"]
    return call_lines.unionByName(plain_lines).repartitionByRange(*order).sortWithinPartitions(*order)
