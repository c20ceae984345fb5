"""Tool calls in chats: linked to their results, checked, ordered and serialised.

Calls and results are joined by conversation and call id, so a conversation of any
length is spread over all tasks.  A call may use the result of another by giving
``"$<call id>"`` as an argument; calls are ordered topologically by that: ``level`` 0
needs no other call, and every further level needs one of the level before.  Each round
settles one level and only keeps the calls still open, so it takes as many rounds as the
longest chain.  Arguments are checked against the parameters that the tools declare.

Defined results: messages without a conversation or call id cannot be linked and are left
out; of several calls or results with one id the first by turn counts; a call in a cycle,
or behind one, has no level; references to unknown calls are ignored; arguments that are
null or no JSON object are an error; an empty table gives an empty result; other columns
may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.sizing import materialize

_ID = ["conv_id", "call_id"]


def _first(messages: DataFrame, role: str, *columns: str) -> DataFrame:
    """The first message of ``role`` for each conversation and call."""
    rows = messages.where((F.col("role") == role) & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    return rows.groupBy(*_ID).agg(F.min(F.struct("turn", *columns)).alias("m")).select(*_ID, "m.*")


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` for every call that can be ordered."""
    named = calls.select("conv_id", F.col("call_id").alias("needs"))
    needs = calls.select(*_ID, F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), F.lit(1)))).alias("needs"))
    open_ = materialize(needs.join(named, ["conv_id", "needs"], "left_semi").select(*_ID, "needs"))
    waiting = materialize(open_.select(*_ID).distinct())
    done = calls.select(*_ID).join(waiting, _ID, "left_anti").withColumn("level", F.lit(0))
    ready, level = done, 0
    while not waiting.isEmpty():
        level += 1
        met = ready.select("conv_id", F.col("call_id").alias("needs"))
        open_ = materialize(open_.join(met, ["conv_id", "needs"], "left_anti").select(*_ID, "needs"))
        ready = materialize(waiting.join(open_, _ID, "left_anti").select(*_ID, F.lit(level).alias("level")))
        if ready.isEmpty():
            break
        waiting = materialize(waiting.join(ready, _ID, "left_anti"))
        done = done.union(ready)
    return done


def _kind(schema: Column) -> Column:
    """The JSON type for the type that Spark finds in a value."""
    return (F.when(schema == "BIGINT", "integer").when(schema.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
            .when(schema.startswith("ARRAY"), "array").when(schema.startswith("OBJECT"), "object")
            .when(schema == "VOID", "null").otherwise(F.lower(schema)))


def _errors() -> Column:
    """What is wrong with ``given`` (name and type) under ``parameters``."""
    text = lambda word, names: F.transform(names, lambda n: F.concat(F.lit(word + " "), n))
    names = F.transform("parameters", lambda p: p["name"])
    given = F.transform("given", lambda g: g["name"])
    missing = F.array_except(F.transform(F.filter("parameters", lambda p: p["required"]), lambda p: p["name"]), given)
    wrong = F.filter("given", lambda g: F.exists("parameters", lambda p: (p["name"] == g["name"]) & (p["type"] != g["type"])
                                                 & ~((p["type"] == "number") & (g["type"] == "integer"))))
    return (F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
            .when(F.col("given").isNull(), F.array(F.lit("no JSON object")))
            .otherwise(F.array_sort(F.concat(text("missing", missing), text("unexpected", F.array_except(given, names)),
                                             text("mistyped", F.transform(wrong, lambda g: g["name"]))))))


def linked_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or lone result: ``conv_id``, ``call_id``, ``turn``, ``tool``,
    ``level``, ``status`` (answered, unanswered or no call), ``errors`` and ``json``, the
    call and its result with sorted keys and no spaces.

    ``messages`` has ``conv_id``, ``turn``, ``role`` (``assistant`` for calls, ``tool``
    for results), ``call_id``, ``tool``, ``arguments`` (JSON) and ``text``.  ``tools`` has
    one row per parameter: ``tool``, ``name``, ``type`` and ``required``.
    """
    calls = materialize(_first(messages, "assistant", "tool", "arguments"))
    results = _first(messages, "tool", "text").select(*_ID, F.col("turn").alias("result_turn"), F.col("text").alias("result"),
                                                     F.lit(True).alias("has_result"))
    declared = tools.groupBy("tool").agg(F.collect_set(F.struct("name", "type", "required")).alias("parameters"))
    parsed = calls.withColumn("v", F.try_parse_json("arguments"))
    parsed = parsed.withColumn("m", F.expr("CASE WHEN schema_of_variant(v) LIKE 'OBJECT%' THEN try_cast(v AS map<string, variant>) END"))
    given = F.transform(F.map_entries("m"), lambda e: F.struct(e["key"].alias("name"), _kind(F.schema_of_variant(e["value"])).alias("type")))
    checked = (parsed.withColumn("given", given).join(declared, "tool", "left").withColumn("errors", _errors())
               .select(*_ID, "turn", "tool", "v", "errors", F.lit(True).alias("has_call")))
    both = checked.join(_levels(calls), _ID, "left").join(results, _ID, "full")
    status = (F.when(F.col("has_call").isNull(), "no call").when(F.col("has_result").isNull(), "unanswered").otherwise("answered"))
    json = F.to_json(F.struct(F.col("v").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), "result"))
    return both.select(*_ID, F.coalesce("turn", "result_turn").alias("turn"), "tool", "level", status.alias("status"),
                       "errors", json.alias("json"))
