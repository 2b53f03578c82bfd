"""Format conversations with tool calls as canonical JSON lines.

Calls and results are stored apart and linked by a hash join on the call's identifier.
Arguments may name the result of another call as ``{"$result": "<call id>"}``.  Such calls
are put after those they need, whatever order they were logged in.  Arguments are checked
against the tool's schema, and everything is written as JSON with sorted keys and no
spare white space, so equal content gives equal bytes.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import stored

NEEDS = re.compile(r'\{\s*"\$result"\s*:\s*"([^"]+)"\s*\}')
TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None), "integer": int, "number": (int, float)}


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def fault(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks ``schema``, or None.

    Knows ``type``, ``enum``, ``properties``, ``required``, ``additionalProperties`` and ``items``.
    A reference to another call's result fits every type.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or kind in ("integer", "number") and isinstance(value, bool)):
        return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
            if found := fault(value[name], known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        return next((f for k, v in enumerate(value) if (f := fault(v, schema.get("items", {}), f"{at}[{k}]"))), None)
    return None


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def checked(name: str | None, arguments: str | None, schemas: dict[str, dict]) -> tuple[str | None, str | None]:
    """(canonical arguments, fault) of one call.

    Arguments that are no JSON, hold half a surrogate pair or are nested too deeply to be read are
    kept as a JSON string.
    """
    try:
        value = json.loads(arguments or "", parse_constant=_no_number)
        text = canonical(value)
        text.encode()
        return text, fault(value, schemas[name]) if name in schemas else "unknown tool"
    except (ValueError, RecursionError):
        return canonical(arguments), "arguments: not JSON"


def steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that need no other, else one more than the last they need.

    Calls in a circle, and those that wait for one, have no step.  References to calls
    that the conversation lacks are ignored, and calls without identifier left out.  Each round settles one step of all
    conversations together.
    """
    key = ["conv_id", "call_id"]
    calls = calls.dropna(subset=key)
    needs = calls.select(*key, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(NEEDS.pattern), 1))).alias("needed"))
    needs = stored(needs.join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_semi"), "needs")
    ready = stored(calls.select(*key).join(needs, key, "left_anti").withColumn("step", F.lit(0)), "steps")
    settled, step = ready, 0
    while not needs.isEmpty():
        step += 1
        needs = stored(needs.join(ready.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_anti"), "needs")
        waiting = calls.select(*key).join(settled, key, "left_anti")
        ready = stored(waiting.join(needs, key, "left_anti").withColumn("step", F.lit(step)), "steps")
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
    return settled


def format_conversations(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """(conv_id, turn, step, kind, call_id, line, fault), one row per message, call and result.

    ``messages`` has conv_id, turn, role and text; ``calls`` has conv_id, turn, call_id,
    name and arguments; ``results`` has conv_id, call_id and content.  Other columns are
    ignored.  Sorted by turn, step, kind and call_id, the lines of a conversation are its
    transcript.  They stay rows, so a conversation of any length needs no single task.

    Exactly repeated rows count once.  Of different calls with one identifier, the earliest is
    linked to its result, and the later ones stay with a fault.  ``fault`` says what is wrong: arguments that break the schema, a
    call without result, a result without call (its turn is NULL), or calls in a circle
    (their step is NULL).  NULL texts and contents become JSON null.  Rows of ``calls`` or
    ``results`` without an identifier are linked to nothing.
    """
    key = ["conv_id", "call_id"]
    call = F.struct("turn", "name", "arguments")
    calls = stored(calls.select(*key, "turn", "name", "arguments").distinct(), "calls")
    firsts = stored(calls.dropna(subset=key).groupBy(*key).agg(F.min(call).alias("first")), "first-calls")
    results = results.select(*key, "content").distinct()

    @F.pandas_udf("arguments string, fault string")
    def check(names: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([checked(n, a, schemas) for n, a in zip(names, arguments)], columns=["arguments", "fault"], dtype=object)

    @F.pandas_udf("string")
    def line(kind: pd.Series, who: pd.Series, call_id: pd.Series, text: pd.Series) -> pd.Series:
        def entry(kind, who, call_id, text):
            if kind == "message":
                return {"role": who, "content": text}
            if kind == "result":
                return {"role": "tool", "tool_call_id": call_id, "content": text}
            return {"role": "assistant", "tool_call": {"id": call_id, "name": who}}

        def written(kind, who, call_id, text):
            line = canonical(entry(kind, who, call_id, text))  # arguments are canonical already and come first by name
            return line.replace('"tool_call":{', '"tool_call":{"arguments":' + text + ",", 1) if kind == "call" else line
        none = lambda v: None if pd.isna(v) else v
        return pd.Series([written(k, none(w), none(c), none(t)) for k, w, c, t in zip(kind, who, call_id, text)], dtype=object)

    order = (calls.join(firsts, key, "left").join(steps(firsts.select(*key, "first.*")), key, "left")
             .withColumn("step", F.when(F.col("first").isNull(), 0).otherwise(F.col("step")))
             .withColumn("again", F.col("first").isNotNull() & ~call.eqNullSafe(F.col("first"))))
    answered = results.select(*key).distinct().withColumn("answered", F.lit(True))
    made = (order.join(answered, key, "left").withColumn("checked", check.asNondeterministic()("name", "arguments"))
            .select("conv_id", "turn", "step", F.lit("call").alias("kind"), "call_id", F.col("name").alias("who"),
                    F.col("checked.arguments").alias("text"),
                    F.coalesce("checked.fault", F.when(F.col("again"), "identifier used before"), F.when(F.col("step").isNull(), "calls in a circle"),
                               F.when(F.col("answered").isNull(), "no result")).alias("fault")))
    got = results.join(order.where("NOT again").select(*key, "turn", "step", F.lit(True).alias("called")), key, "left").select(
        "conv_id", "turn", "step", F.lit("result").alias("kind"), "call_id", F.lit(None).cast("string").alias("who"),
        F.col("content").alias("text"), F.when(F.col("called").isNull(), "no call").alias("fault"))
    said = messages.select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", "turn", F.lit(-1).alias("step"), F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"),
        F.col("role").alias("who"), "text", F.lit(None).cast("string").alias("fault"))
    return said.unionByName(made).unionByName(got).select(
        "conv_id", "turn", "step", "kind", "call_id", line("kind", "who", "call_id", "text").alias("line"), "fault")
