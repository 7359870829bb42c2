"""Pack record arrays into a few compressed rows, which shuffle much faster than many small rows."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int32(),
        "receiver": pa.int32(),
        "kind": pa.string(),
        "records": pa.binary(),
    }
)
MessageBatch = pa.Table | pa.RecordBatch


def build_messages(
    sender: int, receivers: np.ndarray, kind: str, records: np.ndarray
) -> pa.Table:
    """Group the records by receiver and build one message per group."""
    counts = np.bincount(receivers)
    sort_keys = receivers.astype(np.min_scalar_type(len(counts)))
    sorted_records, receivers = records.take(
        np.argsort(sort_keys, kind="stable")
    ), np.flatnonzero(counts)
    payloads = [
        _serialize_records(chunk)
        for chunk in np.split(sorted_records, np.cumsum(counts[receivers]))[:-1]
    ]
    return pa.table(
        [[sender] * len(payloads), receivers, [kind] * len(payloads), payloads],
        schema=MESSAGE_SCHEMA,
    )


def kept(task_id: int, **records_by_kind: np.ndarray) -> pa.Table:
    """Build self-addressed messages that carry state to the same partition in the next stage."""
    task_ids = [task_id] * len(records_by_kind)
    payloads = [_serialize_records(records) for records in records_by_kind.values()]
    return pa.table(
        [task_ids, task_ids, list(records_by_kind), payloads], schema=MESSAGE_SCHEMA
    )


def iter_records_by_sender(
    messages: MessageBatch, kind: str, dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(sender, records)`` for each message of the given kind."""
    columns = (
        messages["kind"].to_pylist(),
        messages["sender"].to_pylist(),
        messages["records"],
    )
    for message_kind, sender, payload in zip(*columns, strict=True):
        if message_kind == kind:
            yield sender, deserialize_records(payload.as_buffer(), dtype)


def read_records(messages: MessageBatch, kind: str, dtype: np.dtype) -> np.ndarray:
    """Concatenate the records from all messages of the given kind."""
    return np.frombuffer(
        b"".join(
            chunk for _, chunk in iter_records_by_sender(messages, kind, np.uint8)
        ),
        dtype,
    )


def deserialize_records(payload: bytes | pa.Buffer, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "lz4"), dtype
    )


def _serialize_records(records: np.ndarray) -> bytes:
    return records.nbytes.to_bytes(8) + pa.compress(
        records.tobytes(), "lz4", asbytes=True
    )
