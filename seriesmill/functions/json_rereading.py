"""Strict Python fallback parser for the few JSON bodies the JVM can't handle, with the same output schema.

The JVM parser rejects some valid JSON: duplicate keys, strings of 20 million characters, keys of 50,000 characters,
numbers of 1,000 digits and 1,000 levels of nesting. It also reformats numbers and reorders keys. This module validates
a body with the standard library, then slices the requested values from its raw text.
"""

import json
import re
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seriesmill.functions.json_shapes import ARRAY, NULL, OBJECT, STRING, Shape

_MAX_DEPTH_PER_PASS = 64
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^\s,:"\[\]{}]++', re.DOTALL)
_NESTING = {"[": 1, "{": 1, "]": -1, "}": -1}
_TYPES = {"{": OBJECT, "[": ARRAY, '"': STRING, "n": NULL}


def parse_with_fallback(body: Column, shape: Shape) -> Column:
    """Parse the fields in ``shape`` from a body of any size or depth. Return null if it is null or not strict JSON."""
    schema = StructType.fromDDL(shape.data_type())
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def reread_json(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_body(raw, shape) if raw else None for raw in bodies.to_pylist()],
            arrow_type,
        )

    return reread_json(body.cast("binary"))


def _parse_body(raw: bytes, shape: Shape) -> dict | None:
    text = raw.decode(errors="replace").strip(" \t\n\r")
    try:
        for fragment in _split_by_depth(text):
            json.loads(
                fragment,
                object_pairs_hook=len,
                parse_int=len,
                parse_constant=_reject_constant,
            )
    except ValueError:
        return None
    return _read(text, shape)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON")


def _split_by_depth(text: str) -> Iterator[str]:
    """Split JSON into depth-limited fragments that are all valid if and only if the input is.

    Each extracted value is replaced by an empty array in its parent fragment.
    """
    stack, depth, offset = [[]], 0, 0
    for token in _TOKEN.finditer(text):
        depth_delta = _NESTING.get(text[token.start()], 0)
        if depth_delta > 0 and depth + 1 == _MAX_DEPTH_PER_PASS * len(stack):
            stack[-1].append(text[offset : token.start()])
            stack.append([])
            offset = token.start()
        elif (
            depth_delta < 0
            and depth
            and depth == _MAX_DEPTH_PER_PASS * (len(stack) - 1)
        ):
            yield "".join(stack.pop()) + text[offset : token.end()]
            stack[-1].append("[]")
            offset = token.end()
        depth += depth_delta
    if depth:
        raise ValueError("unbalanced brackets")
    yield "".join(stack[0]) + text[offset:]


def _read(value: str | None, shape: Shape) -> dict:
    """Parse one node from already validated JSON text."""
    if value is None:
        return {}
    json_type = _TYPES.get(value[0], "LITERAL")
    node = {
        "type": json_type,
        "text": _extract_text(value, json_type, shape.as_sent) if shape.text else None,
    }
    if json_type == OBJECT and (shape.size or shape.members):
        members = _members(value)
        node |= {
            "size": len(members),
            "members": _parse_members(members, shape.members or {}),
        }
    if json_type == ARRAY and shape.size:
        node["size"] = sum(1 for _ in _parts(value))
    if json_type == ARRAY and shape.records:
        items = islice(_parts(value), shape.first)
        node["records"] = [
            _parse_members(_members(item), shape.records) if item[0] == "{" else None
            for item in items
        ]
    return node


def _parse_members(members: Mapping[str, str], shapes: Mapping[str, Shape]) -> dict:
    return {key: _read(members.get(key), shape) for key, shape in shapes.items()}


def _extract_text(value: str, json_type: str, preserve_raw: bool) -> str | bytes | None:
    """Extract a value's text as the JVM does, replacing unpaired surrogates with ``?``.

    Negative zero without an exponent becomes ``0`` unless ``preserve_raw`` is set.
    """
    if json_type == STRING:
        return json.loads(value).encode(errors="replace")
    if json_type == NULL:
        return None
    return "0" if not preserve_raw and re.fullmatch(r"-0(\.0+)?", value) else value


def _members(value: str) -> dict[str, str]:
    parts = _parts(value)
    return {json.loads(key): member for key, member in zip(parts, parts)}


def _parts(value: str) -> Iterator[str]:
    """Yield the raw text of an array's elements, or of an object's alternating keys and values."""
    depth = start = 0
    for token in _TOKEN.finditer(value, 1, len(value) - 1):
        start = start if depth else token.start()
        depth += _NESTING.get(value[token.start()], 0)
        if not depth:
            yield value[start : token.end()]
