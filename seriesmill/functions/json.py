"""Strict JSON parsing that distinguishes missing keys, null values and type mismatches."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from seriesmill.functions.binding import with_computed
from seriesmill.functions.json_rereading import parse_with_fallback
from seriesmill.functions.json_shapes import ARRAY, NULL, OBJECT, STRING, Shape
from seriesmill.functions.numbers import decimal_number

PARSED = "_parsed"

# A variant can be several times larger than its source text and is limited to 128 MiB.
_MAX_VARIANT_TEXT_SIZE = 16 << 20


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON node parsed with a :class:`Shape`, such as ``body["data"]["title"]``. Its predicates are null-safe."""

    place: Column

    def __getitem__(self, key: str) -> Json:
        return Json(self.place["members"][key])

    def is_absent(self) -> Column:
        return self.place["type"].isNull()

    def is_absent_or_null(self) -> Column:
        return self.is_absent() | self._is(NULL)

    def is_object(self) -> Column:
        return self._is(OBJECT)

    def is_list(self) -> Column:
        return self._is(ARRAY)

    def is_string(self) -> Column:
        return self._is(STRING)

    def length(self) -> Column:
        """Return the array length, or null for non-arrays."""
        return when(self.is_list(), self.place["size"])

    def key_count(self) -> Column:
        """Return the number of distinct keys, or null for non-objects."""
        return when(self.is_object(), self.place["size"])

    def records(self) -> Column:
        """Return array elements as structs of nodes, or null for non-arrays. Non-object elements become null."""
        return self.place["records"]

    def text(self) -> Column:
        """Return the text of a present, non-null value."""
        return self.place["text"]

    def string(self) -> Column:
        """Return the decoded JSON string, or null for non-strings."""
        return when(self.is_string(), self.text())

    def number(self) -> Column:
        """Return a finite JSON number or numeric string as a double, or null otherwise."""
        return decimal_number(self.text())

    def _is(self, json_type: str) -> Column:
        return self.place["type"].eqNullSafe(json_type)


def with_parsed_body(df: DataFrame, shape: Shape) -> DataFrame:
    """Parse the ``body`` fields selected by ``shape`` into the ``PARSED`` column, for use by :func:`parsed_body`.

    The JVM parses each body once. A body is sent to the Python fallback only if the JVM can't parse it or would
    reformat a value whose raw text is required; other rows send only a null. Both parsers produce the same values,
    so results don't depend on body size. For duplicate keys, the last value is kept.
    """
    needs_fallback = expr(" OR ".join([f"{PARSED} IS NULL", *_rewrites(PARSED, shape)]))
    parsed_df = with_computed(df, PARSED, expr(_build_parse_sql(shape)))
    return with_computed(
        parsed_df,
        PARSED,
        coalesce(parse_with_fallback(when(needs_fallback, col("body")), shape), PARSED),
    )


def parsed_body() -> Json:
    """Return the root node parsed by :func:`with_parsed_body`. The node is absent if the body isn't strict JSON."""
    return Json(col(PARSED))


def _build_parse_sql(shape: Shape) -> str:
    """Build the expression that parses ``body`` in the JVM, using SQL to avoid a round trip per subexpression.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped in an array with
    its own hash as a sentinel, and is accepted only if that hash is parsed as the second element.
    """
    sentinel = "string(xxhash64(body))"
    wrapped = f"if(octet_length(body) <= {_MAX_VARIANT_TEXT_SIZE}, '[' || body || ',' || {sentinel} || ']', NULL)"
    extract_sql = f"if(try_variant_get(pair, '$[1]', 'string') = {sentinel}, {_read('pair', '$[0]', shape)}, NULL)"
    return f"transform(array(try_parse_json({wrapped})), pair -> {extract_sql})[0]"


def _read(variant: str, path: str, shape: Shape) -> str:
    def get_as(data_type: str) -> str:
        return f"try_variant_get({variant}, '{path}', '{data_type}')"

    # Casting the contents of an object or array to booleans avoids copying them.
    is_object = f"{get_as('struct<_: boolean>')} IS NOT NULL"
    elements = get_as("array<boolean>")
    scalar_type = f"schema_of_variant({get_as('variant')})"
    fields = {
        "type": f"if({is_object}, '{OBJECT}', if({elements} IS NOT NULL, '{ARRAY}', {scalar_type}))"
    }
    if shape.text:
        fields["text"] = f"if({is_object}, NULL, {get_as('string')})"
    if shape.size:
        fields["size"] = (
            f"if({is_object}, size({get_as('map<string, boolean>')}), array_size({elements}))"
        )
    if shape.members:
        fields["members"] = _struct_sql(
            {
                key: _read(variant, f"{path}.{key}", child)
                for key, child in shape.members.items()
            }
        )
    if shape.records:
        records = get_as(
            f"array<struct<{', '.join(f'`{key}`: variant' for key in shape.records)}>>"
        )
        records = f"slice({records}, 1, {shape.first})" if shape.first else records
        record = _struct_sql(
            {
                key: _read(f"record.`{key}`", "$", child)
                for key, child in shape.records.items()
            }
        )
        fields["records"] = (
            f"transform({records}, record -> if(record IS NULL, NULL, {record}))"
        )
    return _struct_sql(fields)


def _struct_sql(fields: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )


def _rewrites(node: str, shape: Shape) -> list[str]:
    """Build SQL predicates that detect ``as_sent`` values of types whose raw text a variant doesn't preserve."""

    def collect_predicates(
        members: str, shapes: Mapping[str, Shape] | None
    ) -> list[str]:
        return [
            pred
            for key, child in (shapes or {}).items()
            for pred in _rewrites(f"{members}.`{key}`", child)
        ]

    predicates = collect_predicates(f"{node}.members", shape.members)
    if shape.as_sent:
        predicates.append(f"{node}.type NOT IN ('{STRING}', '{NULL}')")
    if record_predicates := collect_predicates("record", shape.records):
        predicates.append(
            f"exists({node}.records, record -> {' OR '.join(record_predicates)})"
        )
    return predicates
