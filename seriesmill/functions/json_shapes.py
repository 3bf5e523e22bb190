"""Specifications of the fields to extract from a JSON body, and the schema of the parsed column.

``from_json`` conflates missing keys, null values and type mismatches, but validation of payloads and posted documents
must distinguish them. Each parsed node is therefore a struct with a ``type`` field, which is null for a missing node.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Spark's variant type names. Numbers and booleans use other names.
OBJECT = "OBJECT"
ARRAY = "ARRAY"
STRING = "STRING"
NULL = "VOID"


@dataclass(frozen=True)
class Shape:
    """Specification of what to extract from a JSON node in addition to its type.

    ``text`` extracts a decoded string or a text representation of a number. With ``as_sent``, non-string, non-null
    values keep their raw text. ``size`` counts array elements or distinct object keys. ``members`` selects object
    fields. ``records`` selects fields from each array element, with ``first`` optionally limiting the element count;
    non-object elements become null. Selected keys must be simple identifiers.
    """

    text: bool = False
    as_sent: bool = False
    size: bool = False
    members: Mapping[str, Shape] | None = None
    records: Mapping[str, Shape] | None = None
    first: int | None = None

    def data_type(self) -> str:
        fields = {
            "type": "string",
            "text": self.text and "string",
            "size": self.size and "int",
            "members": self.members and _struct_ddl(self.members),
            "records": self.records and f"array<{_struct_ddl(self.records)}>",
        }
        return f"struct<{', '.join(f'{name}: {field_type}' for name, field_type in fields.items() if field_type)}>"


TEXT = Shape(text=True)
RAW_TEXT = Shape(text=True, as_sent=True)


def _struct_ddl(shapes: Mapping[str, Shape]) -> str:
    return f"struct<{', '.join(f'`{key}`: {shape.data_type()}' for key, shape in shapes.items())}>"
