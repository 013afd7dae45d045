from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from dropmill.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    pack_records,
    unpack_packets,
    unpack,
)
from dropmill.workspace import create_local_df

UINT64_STRATEGY = st.sampled_from(
    [0, 255, 2**24 - 2, 2**24 - 1, 2**24, 2**64 - 1]
) | st.integers(0, 2**64 - 1)


@given(st.lists(st.tuples(UINT64_STRATEGY, UINT64_STRATEGY)))
def test_pack_unpack_round_trip(pairs):
    records = np.array(pairs, np.uint64).reshape(-1, 2).T
    assert (
        unpack(pa.array([pack_records(records)] * 2)).T.tolist()
        == list(map(list, pairs)) * 2
    )


def test_packets_per_sender_are_bounded_regardless_of_slice_count():
    slice_ids = np.random.default_rng(0).integers(0, 10**7, 100_000)
    assert (
        len(Exchange(10**7).send(slice_ids, slice_ids.astype(np.uint64)[None])[1])
        <= 512
    )


def test_multi_stage_shuffle_routes_every_record_to_its_slice(spark):
    exchange = Exchange(100, fan_out=4)
    values = np.arange(1000, dtype=np.uint64)
    sent_batches = [
        exchange.send(chunk % 100, chunk[None]) for chunk in np.split(values, 5)
    ]
    packets_df = create_local_df(
        spark,
        [
            (int(slice_id), packet)
            for batch in sent_batches
            for slice_id, packet in zip(*batch)
        ],
        PACKET_SCHEMA,
    )
    delivered = exchange.deliver(packets_df).toArrow()
    for slice_id in range(100):
        slice_packets = delivered.filter(delivered["slice"].to_numpy() == slice_id)
        assert sorted(unpack_packets(slice_packets)[0].tolist()) == list(
            range(slice_id, 1000, 100)
        )
