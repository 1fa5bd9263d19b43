"""Schema drift profiling of the fields in raw responses, independent of the declared schema."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline

from shelftrace.operators.documents import is_successful

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

# Special cases: the only array with positional fields, and the only object with dynamic keys.
_SLOTS = "$.products[].csv"
_RANKS_BY_ID = "$.products[].salesRanks"


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def count_fields(body: str | None) -> Counter[tuple[str, str]]:
    """Count the values in a JSON string by path and type. Duplicate keys use the last value."""
    try:
        root = json.loads(
            body or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return Counter([("$", "invalid")])
    counts, stack = Counter(), [("$", [root])]
    while stack:
        path, values = stack.pop()
        type_counts = Counter(map(type, values))
        counts.update(
            {(path, _JSON_TYPES[type_]): count for type_, count in type_counts.items()}
        )
        for value in values if dict in type_counts or list in type_counts else ():
            if isinstance(value, list) and path == _SLOTS:
                stack += [
                    (f"{path}[{index}]", [child]) for index, child in enumerate(value)
                ]
            elif isinstance(value, list):
                stack.append((f"{path}[]", value))
            elif isinstance(value, dict) and path == _RANKS_BY_ID:
                stack.append((f"{path}.*", list(value.values())))
            elif isinstance(value, dict):
                stack += [(f"{path}.{key}", [child]) for key, child in value.items()]
    return counts


def profile_schema_drift(responses: DataFrame) -> DataFrame:
    """Report counts and first/last seen times per JSON path and type in successful responses.

    Bodies are reduced to field counts map-side, so only the counts are shuffled. Duplicate
    responses are counted once.
    """
    entry_type = pa.struct(
        {"path": pa.string(), "kind": pa.string(), "count": pa.int64()}
    )

    @arrow_udf("array<struct<path: string, kind: string, count: bigint>>")
    def count_fields_udf(bodies: pa.Array) -> pa.Array:
        per_body = (count_fields(body.as_py()).items() for body in bodies)
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        rows = (
            [(p.encode(errors="replace"), k, n) for (p, k), n in counts]
            for counts in per_body
        )
        return pa.array(rows, pa.list_(entry_type))

    return (
        responses.filter(is_successful())
        .select(
            "response_id", "marketplace", "fetched_at", inline(count_fields_udf("body"))
        )
        .distinct()
        .groupBy("marketplace", "path", "kind")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
