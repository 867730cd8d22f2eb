"""Tool calls of conversations: linked to their results, ordered, validated and serialised.

Calls and results are joined on conversation and call id. A call may use the result
of another: an argument ``{"$result": "<call id>"}`` stands for it. Calls are ordered
topologically by these references. Most point to earlier calls, so turn and place are
an order already; only conversations with a reference to a later call are gathered,
as ids without texts, and sorted in waves. Calls that wait for each other, or for a
result that isn't there, are errors. Arguments are checked against the tool's schema,
and each call becomes one line of canonical JSON: keys sorted, no spaces, no escapes
but those JSON needs.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float), "integer": int,
}


def _escaped(text: str) -> str:
    """Write half surrogates, which UTF-8 can't hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value) -> str:
    """JSON text that is equal for equal values; numbers without a fraction are written as integers."""

    def plain(v):
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() and abs(v) < 2**53 else v

    return _escaped(json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def references(value) -> list[str]:
    """Ids of the calls whose results an argument value uses."""
    if isinstance(value, dict):
        if value.keys() == {"$result"} and isinstance(value["$result"], str):
            return [value["$result"]]
        return [r for v in value.values() for r in references(v)]
    return [r for v in value for r in references(v)] if isinstance(value, list) else []


def _is(value, kind: str) -> bool:
    if isinstance(value, bool) and kind in ("number", "integer"):
        return False
    return isinstance(value, _TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def problems(value, schema: Mapping, path: str = "$") -> list[str]:
    """What keeps a value from fitting a JSON schema: type, enum, required, properties, additionalProperties, items, minimum, maximum.

    The result of another call fits anywhere.
    """
    if isinstance(value, dict) and references(value) and value.keys() == {"$result"}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return [f"{path}: not {' or '.join(kinds)}"]
    found = [f"{path}: not allowed"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", -math.inf) or value > schema.get("maximum", math.inf):
            found.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known:
                found += problems(value[k], known[k], f"{path}.{k}")
            elif schema.get("additionalProperties", True) is False:
                found.append(f"{path}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [p for i, v in enumerate(value) for p in problems(v, schema["items"], f"{path}[{i}]")]
    return found


def waves(calls: pd.DataFrame) -> pd.DataFrame:
    """The wave of each call of a conversation; null for calls that wait for each other.

    A call comes in the wave of the calls that it uses, or in the next if one of
    them stands behind it. So wave, turn and place are a topological order.
    """
    at = {c.call_id: (c.turn, c.place) for c in calls.itertuples()}
    used = {c.call_id: [u for u in c.used if u in at] for c in calls.itertuples()}
    users, open_uses = defaultdict(list), {c: len(u) for c, u in used.items()}
    for call, sources in used.items():
        for source in sources:
            users[source].append(call)
    wave, ready = {}, [c for c, n in open_uses.items() if not n]
    while ready:
        call = ready.pop()
        wave[call] = max((wave[u] + (at[u] >= at[call]) for u in used[call]), default=0)
        for user in users[call]:
            open_uses[user] -= 1
            if not open_uses[user]:
                ready.append(user)
    return calls[["conv_id", "call_id"]].assign(wave=[wave.get(c) for c in calls.call_id]).astype({"wave": "Int64"})


def _refuse(text: str):
    raise ValueError(f"{text} is not JSON")


def link_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call, with its result, its errors and its line of JSON.

    ``calls`` has ``conv_id``, ``turn``, ``place`` (among the calls of a turn),
    ``call_id``, ``name`` and ``arguments`` (JSON text); ``results`` has
    ``conv_id``, ``turn``, ``call_id`` and ``content``. Of repeated calls or
    results with one id the first counts. Rows with a null ``conv_id`` or
    ``call_id`` can't be linked and are left out, as are results without a call.

    Returns ``conv_id``, ``wave``, ``turn``, ``place`` (in this order a topological
    order), ``call_id``, ``name``, ``has_result`` (a result in a later turn),
    ``errors`` and ``line``. ``wave`` is 0 unless a conversation refers to later
    calls, and null for calls that wait for each other. ``line`` is null if the
    arguments aren't JSON.
    """
    key = ["conv_id", "call_id"]
    first = calls.dropna(subset=key).groupBy(*key).agg(F.min(F.struct("turn", "place", "name", "arguments")).alias("call")).select(*key, "call.*")
    answers = results.dropna(subset=key).groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("answer"))
    linked = (first.join(answers, key, "left")
              .withColumn("has_result", F.coalesce(F.col("answer.turn") > F.col("turn"), F.lit(False)))
              .withColumn("content", F.when(F.col("has_result"), F.col("answer.content"))))

    @pandas_udf("used array<string>, errors array<string>, arguments string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for names, texts in batches:
            rows = []
            for name, text in zip(names, texts, strict=True):
                try:
                    value = json.loads(text or "", parse_constant=_refuse)
                    line = canonical(value)
                except (ValueError, RecursionError):
                    rows.append(([], ["$: not JSON"], None))
                    continue
                errors = problems(value, schemas[name]) if name in schemas else ["unknown tool"]
                rows.append((sorted({_escaped(r) for r in references(value)}), list(map(_escaped, errors)), line))
            yield pd.DataFrame(rows, columns=["used", "errors", "arguments"])

    read_calls = linked.withColumn("read", read("name", "arguments"))
    sources = linked.select("conv_id", F.col("call_id").alias("used"), F.struct("turn", "place").alias("source"), F.col("has_result").alias("known"))
    uses = (read_calls.select(*key, F.struct("turn", "place").alias("at"), F.explode("read.used").alias("used"))
            .join(sources, ["conv_id", "used"], "left"))
    broken = (uses.filter("known is null or not known").groupBy(*key)
              .agg(F.sort_array(F.collect_list(F.concat(F.lit("no result: "), "used"))).alias("broken")))
    crossed = uses.filter("source >= at").select("conv_id").distinct()
    types = f"conv_id {calls.schema['conv_id'].dataType.simpleString()}, call_id string, wave long"
    ordered = (read_calls.join(crossed, "conv_id", "left_semi").select(*key, "turn", "place", F.col("read.used").alias("used"))
               .groupBy("conv_id").applyInPandas(waves, types).withColumn("sorted", F.lit(True)))

    @pandas_udf("string")
    def write(conv: pd.Series, ids: pd.Series, names: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.Series:
        return pd.Series([
            None if a is None else canonical({"arguments": json.loads(a), "conversation": c, "id": i, "name": n, "result": r})
            for c, i, n, a, r in zip(conv, ids, names, arguments, contents, strict=True)], dtype=object)

    waiting = F.when(F.col("sorted") & F.col("wave").isNull(), F.array(F.lit("waits for itself")))
    none = F.array().cast("array<string>")
    return (read_calls.join(broken, key, "left").join(ordered, key, "left")
            .select("conv_id", F.when(F.col("sorted"), F.col("wave")).otherwise(0).alias("wave"), "turn", "place", "call_id", "name", "has_result",
                    F.concat("read.errors", F.coalesce("broken", none), F.coalesce(waiting, none)).alias("errors"),
                    write(F.col("conv_id").cast("string"), "call_id", "name", "read.arguments", "content").alias("line")))
