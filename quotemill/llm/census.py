"""Compute the corpus-wide minimum value per fingerprint and propagate it to every occurrence.

A corpus has about as many fingerprints as words, far too many for one Spark row each. Instead, each
document block shuffles them in compressed packets to the block that owns them, and only changed
values are sent back. Each block deduplicates its fingerprints before sending. With more blocks than
``fan_out``, packets are routed over several hops and aggregated at each one, so that they stay
large and no task receives the same fingerprint more than ``fan_out`` times.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from quotemill.llm.arrays import sizes_to_offsets, run_start_mask, runs, mix64
from quotemill.llm.rows import Blocks

FAN_OUT = 16384

_PACKET_SCHEMA = "block bigint, sender bigint, packet binary"


@dataclass(frozen=True)
class LookupRequest:
    """A block's fingerprints, one column of ``values`` per fingerprint, and a result callback.

    ``answered`` is called with an array shaped like ``values`` that holds, for each entry, the
    lexicographically smallest column with the same fingerprint across all blocks.
    """

    fingerprints: np.ndarray
    values: np.ndarray
    answered: Callable[[np.ndarray], pa.Table]


RequestBuilder = Callable[[pa.Table], LookupRequest]


def lookup_fingerprints(
    blocks: Blocks, build_request: RequestBuilder, schema: str, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return each block's callback output. ``build_request`` gets a block twice, sorted by id."""
    hops = max(1, ceil(log(blocks.count, fan_out)))
    radix = ceil(blocks.count ** (1 / hops))
    strides = [radix**hop for hop in range(hops)]
    return _route_requests(
        blocks.rows,
        lambda docs: build_request(docs.sort_by("doc_id")),
        schema,
        radix,
        strides,
    )


def _route_requests(
    df: DataFrame,
    build_request: RequestBuilder,
    schema: str,
    radix: int,
    strides: list[int],
) -> DataFrame:
    """Route requests, replacing one digit of the block id with a fingerprint digit at each hop."""

    def resolve_locally(table: pa.Table) -> pa.Table:
        request = build_request(table)
        return request.answered(request.values[:, _argmin_by_fingerprint(request)])

    if not strides:
        return df.groupBy("block").applyInArrow(resolve_locally, schema)

    def get_routes(
        block: int, request: LookupRequest, argmin: np.ndarray
    ) -> dict[int, np.ndarray]:
        idx = np.flatnonzero(argmin == np.arange(len(argmin)))
        digits = (request.fingerprints[idx] % np.uint64(radix)).astype(
            np.min_scalar_type(radix)
        )
        order = np.argsort(digits, kind="stable")
        idx, digits = idx[order], digits[order]
        base = block - block // strides[0] % radix * strides[0]
        return {
            base + int(digits[start]) * strides[0]: idx[start : start + size]
            for start, size in zip(*runs(digits))
        }

    def send_requests(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        request = build_request(table)
        quotients = request.fingerprints // np.uint64(radix)
        routes = get_routes(block, request, _argmin_by_fingerprint(request))
        packets = {
            dest: _encode_packet(quotients[idx], request.values[:, idx])
            for dest, idx in routes.items()
        }
        return _build_packet_table(block, packets)

    def apply_responses(table: pa.Table, responses: pa.Table) -> pa.Table:
        request = build_request(table)
        argmin = _argmin_by_fingerprint(request)
        values = request.values.copy()
        routes = get_routes(table["block"][0].as_py(), request, argmin)
        for sender, packet in zip(
            responses["sender"].to_pylist(), responses["packet"].to_pylist()
        ):
            index_deltas, min_values = _decode_packet(packet)
            values[:, routes[sender][index_deltas.cumsum()]] = min_values
        return request.answered(values[:, argmin])

    packets = df.groupBy("block").applyInArrow(send_requests, _PACKET_SCHEMA)
    responses = _route_requests(
        packets, _merge_requests, _PACKET_SCHEMA, radix, strides[1:]
    )
    return (
        df.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply_responses, schema)
    )


def _merge_requests(packets: pa.Table) -> LookupRequest:
    packets = packets.sort_by("sender")
    fingerprints, values = zip(
        *(_decode_packet(packet) for packet in packets["packet"].to_pylist())
    )
    offsets = sizes_to_offsets([len(part) for part in fingerprints])

    def build_responses(min_values: np.ndarray) -> pa.Table:
        responses = {}
        for sender, sent_values, start in zip(
            packets["sender"].to_pylist(), values, offsets
        ):
            resolved_values = min_values[:, start : start + sent_values.shape[1]]
            changed_idx = np.flatnonzero((resolved_values != sent_values).any(axis=0))
            if len(changed_idx):
                index_deltas = np.diff(changed_idx, prepend=0).view(np.uint64)
                responses[sender] = _encode_packet(
                    index_deltas, resolved_values[:, changed_idx]
                )
        return _build_packet_table(packets["block"][0].as_py(), responses)

    return LookupRequest(
        np.concatenate(fingerprints), np.concatenate(values, axis=1), build_responses
    )


def _argmin_by_fingerprint(request: LookupRequest) -> np.ndarray:
    """Return, for each entry, the index of the first minimum among entries with its fingerprint."""
    keys = request.fingerprints
    argmin = np.arange(len(request.fingerprints))
    # Most fingerprints are unique. Filter them out with a plain sort, with indices in the low bits.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = np.sort(mix64(keys) & ~index_mask | argmin.view(np.uint64))
    is_run_start = run_start_mask(packed & ~index_mask)
    dup_idx = (packed[~(is_run_start & np.roll(is_run_start, -1))] & index_mask).view(
        np.int64
    )
    dup_idx = dup_idx[np.lexsort((*request.values[::-1, dup_idx], keys[dup_idx]))]
    starts, sizes = runs(keys[dup_idx])
    argmin[dup_idx] = np.repeat(dup_idx[starts], sizes)
    return argmin


def _build_packet_table(sender: int, packets: dict[int, bytes]) -> pa.Table:
    return pa.table(
        {
            "block": pa.array(list(packets), pa.int64()),
            "sender": pa.array([sender] * len(packets), pa.int64()),
            "packet": pa.array(list(packets.values()), pa.binary()),
        }
    )


def _encode_packet(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Encode keys as is and values as zigzag deltas, in byte planes for better compression."""
    deltas = np.diff(values, prepend=0)
    columns = np.empty((1 + len(values), len(keys)), "<u8")
    columns[0], columns[1:] = keys, ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    planes = columns.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return bytes([len(columns)]) + zstandard.compress(planes.tobytes(), 1)


def _decode_packet(packet: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packet[1:]), np.uint8).reshape(
        packet[0], 8, -1
    )
    columns = planes.transpose(0, 2, 1).copy().view("<u8")[:, :, 0]
    zigzag, one = columns[1:], np.uint64(1)
    deltas = (zigzag >> one).view(np.int64) ^ -(zigzag & one).view(np.int64)
    return columns[0].copy(), deltas.cumsum(axis=1)
