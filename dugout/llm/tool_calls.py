"""Linking of tool calls with their results, in an order in which they can be replayed."""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.storage import settle
from dugout.session import ship_package

KEY = ["conv_id", "call_id"]
#: An argument that is an object with this key alone stands for the result of the call it names.
REFERENCE = "$result"
KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def _no_repeats(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a key occurs twice")
    return found


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} isn't JSON")


def parse_arguments(text: str | None) -> dict | None:
    """The arguments of a JSON object; None for anything else, including an object that repeats a key."""
    try:
        found = json.loads(text or "", object_pairs_hook=_no_repeats, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def canonical_json(value: object) -> str:
    """JSON with sorted keys, without spaces, each value in its own type."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def needed_call(value: object) -> str | None:
    """The call whose result an argument stands for."""
    if isinstance(value, dict) and value.keys() == {REFERENCE} and isinstance(value[REFERENCE], str):
        return value[REFERENCE]
    return None


def fits(arguments: dict | None, schema: Mapping[str, str] | None) -> bool:
    """Whether these are exactly the arguments of a schema, in the right types; a reference fits every type."""
    def right(value: object, kind: str) -> bool:
        if needed_call(value) is not None:
            return True
        return isinstance(value, KINDS[kind]) and (kind == "boolean" or not isinstance(value, bool))

    return (arguments is not None and schema is not None and arguments.keys() == schema.keys()
            and all(right(arguments[k], kind) for k, kind in schema.items()))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per call: its ``step``, ``status`` and ``record``, the canonical JSON of call and result.

    ``calls`` has ``conv_id``, ``call_id``, ``name`` and ``arguments`` (a JSON object), ``results`` has
    ``conv_id``, ``call_id`` and ``content``.  An argument ``{"$result": "x"}`` takes the result of call ``x``, so that
    call comes first: ``step`` is 0 for calls that need no other, and one more than the latest call needed
    otherwise.  ``schemas`` maps each tool to its arguments and their JSON types (``KINDS``).

    ``status`` is ``cyclic`` for calls that wait for each other or for a missing call (``step`` NULL), else
    ``invalid`` for arguments against the schema or malformed, ``unanswered`` without a result, or ``ok``.
    Of repeated ids the least row counts; rows with a NULL key are left out.
    """
    ship_package(calls.sparkSession)

    @F.pandas_udf("valid boolean, needs array<string>")
    def examine(name: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        parsed = [parse_arguments(a) for a in arguments]
        needs = [sorted({n for v in (p or {}).values() if (n := needed_call(v)) is not None}) for p in parsed]
        return pd.DataFrame({"valid": [fits(p, schemas.get(n)) for n, p in zip(name, parsed)], "needs": needs})

    @F.pandas_udf("string")
    def record(call_id: pd.Series, name: pd.Series, arguments: pd.Series, content: pd.Series) -> pd.Series:
        return pd.Series([canonical_json({"arguments": parse_arguments(a), "call_id": i, "content": c, "name": n})
                          for i, n, a, c in zip(call_id, name, arguments, content)], dtype=object)

    first = calls.dropna(subset=KEY).groupBy(KEY).agg(F.min(F.struct("name", "arguments")).alias("c"))
    parsed = settle(first.select(*KEY, "c.*", examine("c.name", "c.arguments").alias("x")).select(
        *KEY, "name", "arguments", "x.*"), "tool-calls")
    needs = settle(parsed.select(*KEY, F.explode("needs").alias("need")), "call-needs")
    # Each round orders the calls whose needs are all met, as in a topological sort by layers.
    done = settle(parsed.where(F.size("needs") == 0).select(*KEY, F.lit(0).alias("step")), "call-order")
    step, found = 0, True
    while found:
        step += 1
        met = done.select("conv_id", F.col("call_id").alias("need"), F.lit(True).alias("met"))
        ready = (needs.join(done.select(*KEY), KEY, "left_anti").join(met, ["conv_id", "need"], "left")
                 .groupBy(KEY).agg(F.count("*").alias("n"), F.count("met").alias("met"))
                 .where(F.col("n") == F.col("met")).select(*KEY, F.lit(step).alias("step")))
        ready = settle(ready, "call-order")
        found = ready.limit(1).count() > 0
        done = done.unionByName(ready)
    answers = results.dropna(subset=KEY).groupBy(KEY).agg(F.min("content").alias("content"))
    linked = parsed.join(done, KEY, "left").join(answers, KEY, "left")
    status = (F.when(F.col("step").isNull(), "cyclic").when(~F.col("valid"), "invalid")
              .when(F.col("content").isNull(), "unanswered").otherwise("ok"))
    return linked.select(*KEY, "name", "step", status.alias("status"),
                         record("call_id", "name", "arguments", "content").alias("record"))
