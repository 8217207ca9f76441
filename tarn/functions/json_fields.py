"""Fields and types that JSON texts hold."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Field = tuple[tuple[str, ...], str]


class Pairs(list):
    """The members of an object in order, keys that repeat included."""


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


#: Strict decoding: no NaN or Infinity; numbers of any length are not converted.
_DECODER = json.JSONDecoder(object_pairs_hook=Pairs, parse_constant=_not_json, parse_int=lambda digits: 0, parse_float=lambda digits: 0)


def fields_of(text: str) -> set[Field]:
    """Every path in a JSON text with the type of the value found there.

    An array's elements have the array's path plus ``[]``.  Text that is not
    valid JSON as a whole, or nested deeper than Python's parser goes (some
    thousand levels), has the empty path and the type ``invalid`` only.
    """
    try:
        waiting = [((), _DECODER.decode(text))]
    except (ValueError, RecursionError):
        return {((), "invalid")}
    found = set()
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, Pairs):
            kind = "object"
            waiting += [((*path, key), item) for key, item in value]
        elif isinstance(value, list):
            kind = "array"
            waiting += [((*path, "[]"), item) for item in value]
        else:
            kind = "null" if value is None else {str: "string", bool: "boolean", int: "number"}[type(value)]
        found.add((path, kind))
    return found


def json_fields(text: str | Column) -> Column:
    """The :func:`fields_of` a text column as an array of ``(path, type)``; null for null."""
    kind = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("type", pa.string())]))

    @F.arrow_udf("array<struct<path: array<string>, type: string>>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = ([{"path": p, "type": t} for p, t in fields_of(x)] if x is not None else None for x in texts.to_pylist())
            yield pa.array(rows, kind)

    return read(text)


def count_fields(texts: DataFrame) -> DataFrame:
    """Texts ``(source, text)`` that hold each path and type, as rows ``(source, path, type, texts)``."""
    found = texts.where("text is not null").select("source", F.explode(json_fields("text")).alias("field"))
    return found.groupBy("source", "field.path", "field.type").agg(F.count("*").alias("texts"))
