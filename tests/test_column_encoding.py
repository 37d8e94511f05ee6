"""Test that matrix columns sent to tiles are encoded losslessly in a few bytes per cell."""

import math

import pyarrow as pa
import pytest

from pairpick.operators import tile_product


def make_packed_columns(
    id_type: pa.DataType, ids: list[list], scores: list[list]
) -> pa.Table:
    return pa.table(
        {
            "item_b": pa.array([column[0] for column in ids], id_type),
            "stripe": pa.array([0] * len(ids), pa.int32()),
            "blocks": pa.array([[0]] * len(ids), pa.list_(pa.int32())),
            "item_a": pa.array(ids, pa.list_(id_type)),
            "score": pa.array(scores, pa.list_(pa.float64())),
        }
    )


@pytest.mark.parametrize(
    ("kind", "ids"),
    [
        (pa.string(), [["", "é"], ["x" * 300], ["7", "07", "7 "], [""]]),
        (pa.int64(), [[1, -2], [2**63 - 1], [0, 10, 9], [5]]),
        (pa.string(), []),
    ],
)
def test_column_encoding_round_trip(kind, ids):
    scores = [[0, 255], [256], [0.1, 2**53, math.inf], [-1.5]]
    columns = make_packed_columns(kind, ids, scores[: len(ids)])
    encoded = tile_product.encode_columns(columns, ["score"])
    decoded = tile_product.decode_columns(
        pa.concat_tables([encoded[:1], encoded[1:]]), ["score"]
    )
    assert decoded.to_pydict() == columns.select(decoded.column_names).to_pydict()


def test_small_counts_and_id_lengths_use_one_byte_each():
    columns = make_packed_columns(
        pa.string(), [[f"{n:04}" for n in range(1000)]], [[3] * 1000]
    )
    assert tile_product.encode_columns(columns, ["score"]).nbytes < 6100
