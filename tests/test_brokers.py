"""Tests that assigning sequence numbers to broker records does not materialize their payloads."""

from __future__ import annotations

from unittest.mock import patch

from boughline.sources import brokers
from tests.support import assert_rows_equal, timestamp_at, make_df


def test_assign_sequence_numbers_does_not_materialize_payloads(spark):
    records_df = make_df(
        spark,
        [(None, bytes([n]), "t", n % 2, n, timestamp_at(n)) for n in range(4)],
        brokers.RECORD_SCHEMA,
    )
    with patch.object(brokers, "materialize", wraps=brokers.materialize) as spy:
        sequenced_df = brokers.assign_sequence_numbers(records_df, first_seq=10)
    assert not any("value" in call.args[0].columns for call in spy.call_args_list)
    assert_rows_equal(
        sequenced_df.selectExpr("seq", "hex(msg_value)"),
        [(10 + n, f"0{n}") for n in range(4)],
    )
