"""Vectorized encoding and decoding of flat Avro records over Arrow batches.

Spark's Avro functions require an external package and cannot distinguish a truncated record from
one with null fields. This implementation iterates over fields, never over rows.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPARK_TYPES = {"int": "int", "long": "bigint", "double": "double", "string": "string"}


@dataclass(frozen=True)
class AvroField:
    """An int, long, double or string field. Optional fields are ``[null, type]`` unions."""

    name: str
    type: str
    optional: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.type, str) or self.type not in SPARK_TYPES:
            raise ValueError(
                f"Field {self.name!r} has the unsupported Avro type {self.type!r}"
            )


AvroSchema = Sequence[AvroField]


def parse_schema(schema_json: str) -> AvroSchema:
    """Parse the fields of a JSON Avro record schema, as served by a schema registry."""
    fields = []
    for field in json.loads(schema_json)["fields"]:
        match field["type"]:
            case ["null", avro_type]:
                fields.append(AvroField(field["name"], avro_type, optional=True))
            case avro_type:
                fields.append(AvroField(field["name"], avro_type))
    return tuple(fields)


def to_avro(record: Column, schema: AvroSchema) -> Column:
    """Encode a struct as Avro binary, returning null if a required field is null."""

    def encode(records: pa.Array) -> pa.Array:
        encoded_fields = [
            _encode_field(records.field(field.name), field) for field in schema
        ]
        return pc.binary_join_element_wise(*encoded_fields, b"")

    typed_fields = [
        record[f.name].cast(SPARK_TYPES[f.type]).alias(f.name) for f in schema
    ]
    return arrow_udf(encode, "binary")(struct(*typed_fields))


def from_avro(payload: Column, schema: AvroSchema) -> Column:
    """Decode the leading Avro record into a struct, or null if it is truncated or malformed.

    String fields are returned as binary because they are not guaranteed to be valid UTF-8.
    """

    def decode(payloads: pa.Array) -> pa.Array:
        reader = _AvroBatchReader(payloads)
        values = [reader.field(field) for field in schema]
        names = [field.name for field in schema]
        return pa.StructArray.from_arrays(values, names, mask=pa.array(~reader.intact))

    types = SPARK_TYPES | {"string": "binary"}
    fields = ", ".join(f"`{field.name}`: {types[field.type]}" for field in schema)
    return arrow_udf(decode, f"struct<{fields}>")(payload)


class _AvroBatchReader:
    """Reader with one cursor per message. Clears ``intact`` for truncated or malformed messages."""

    def __init__(self, payloads: pa.Array) -> None:
        self.intact = payloads.is_valid().to_numpy(zero_copy_only=False)
        payloads = payloads.cast(pa.large_binary())
        _, offset_buffer, data = payloads.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        # Pad the buffer so reads at the very end stay in bounds.
        self._data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
        )
        self._position = offsets[:-1]
        self._end = offsets[1:]

    def field(self, field: AvroField) -> pa.Array:
        present = self.intact.copy()
        if field.optional:
            union_index = self._integer(present, 64)
            self.intact &= (union_index == 0) | (union_index == 1)
            present = self.intact & (union_index == 1)
        if field.type == "double":
            starts = self._advance(present, 8)
            values = pa.array(
                self._data[starts[:, None] + np.arange(8)].view("<f8").ravel()
            )
        elif field.type == "string":
            values = self._bytes(present)
        elif field.type == "int":
            values = pa.array(self._integer(present, 32).astype(np.int32))
        else:
            values = pa.array(self._integer(present, 64))
        return pc.if_else(pa.array(present), values, None)

    def _advance(self, mask: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Advance the cursors selected by ``mask`` by ``size`` bytes and return the old offsets."""
        starts = self._position
        self.intact &= ~mask | ((size >= 0) & (size <= self._end - starts))
        self._position = starts + np.where(mask & self.intact, size, 0)
        return starts

    def _integer(self, mask: np.ndarray, bits: int) -> np.ndarray:
        """Decode zigzag varints (7-bit groups, least significant first)."""
        unsigned = np.zeros(len(mask), np.uint64)
        active = mask & self.intact
        for shift in range(0, bits, 7):
            if not active.any():
                break
            byte = np.where(active, self._data[self._advance(active, 1)], 0).astype(
                np.uint64
            )
            self.intact &= byte >> min(bits - shift, 8) == 0
            unsigned |= (byte & 0x7F) << shift
            active = self.intact & (byte > 0x7F)
        return (unsigned >> 1).astype(np.int64) ^ -(unsigned & 1).astype(np.int64)

    def _bytes(self, mask: np.ndarray) -> pa.Array:
        starts = self._advance(mask, self._integer(mask, 64))
        # View the buffer as slices that alternate between values and the gaps between them.
        offsets = np.append(np.column_stack([starts, self._position]), len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return slices.take(np.arange(0, len(slices), 2)).cast(pa.binary())


def _encode_field(values: pa.Array, field: AvroField) -> pa.Array:
    if field.type == "double":
        numbers = values.fill_null(0.0).to_numpy()
        canonical = np.where(np.isnan(numbers), np.nan, numbers).astype("<f8")
        encoded = _build_binary_array(canonical.view(np.uint8), np.full(len(values), 8))
    elif field.type == "string":
        data = values.cast(pa.binary())
        encoded = pc.binary_join_element_wise(
            _encode_integers(pc.binary_length(data)), data, b""
        )
    else:
        encoded = _encode_integers(values)
    if not field.optional:
        return pc.if_else(values.is_valid(), encoded, None)
    return pc.if_else(
        values.is_valid(), pc.binary_join_element_wise(b"\2", encoded, b""), b"\0"
    )


def _encode_integers(values: pa.Array) -> pa.Array:
    signed = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(0, 64, 7, dtype=np.uint64)
    varint_bytes = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    return _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _build_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
