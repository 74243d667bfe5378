"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def joined_digests(pieces: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """(key, sha256): the SHA-256 of each key's texts in their order, joined by ``separator``.

    The texts are read as a sorted stream, so a key's texts are never held together.
    Null texts count as empty; a key without rows has no digest.
    """
    between = separator.encode()

    def digest(batches):
        current, running = None, None
        for batch in batches:
            keys, digests = [], []
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or k != current:
                    if running:
                        keys.append(current)
                        digests.append(running.hexdigest())
                    current, running = k, hashlib.sha256()
                else:
                    running.update(between)
                running.update((t or "").encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(digests, pa.string())],
                                             [key, "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type),
                                              pa.array([running.hexdigest()])], [key, "sha256"])

    ordered = pieces.select(key, text, order).repartition(key).sortWithinPartitions(key, order)
    schema = T.StructType([pieces.schema[key], T.StructField("sha256", T.StringType())])
    return ordered.mapInArrow(digest, schema)
