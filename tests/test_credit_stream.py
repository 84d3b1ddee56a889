"""Steps of the credit stream that work on many requests or cards at a time. All requests are made up for the test."""

import datetime as dt

import pandas as pd
import pyarrow as pa

from cardledger.streaming import credit_stream as cs


def _request(number, second, card):
    return dict.fromkeys(cs.REQUEST_COLUMNS) | {"request_id": number, "received_at": dt.datetime(2020, 1, 1, 0, 0, second), "card_id": card}


def test_earliest_copies_of_many_requests_are_found_in_one_call():
    types = {"request_id": pa.int64(), "received_at": pa.timestamp("us"), "card_id": pa.int64()}
    schema = pa.schema([(c, types.get(c, pa.string())) for c in cs.REQUEST_COLUMNS])
    batches = [pa.RecordBatch.from_pylist(rows, schema) for rows in (
        [_request(2, 9, 5), _request(1, 3, 5), _request(1, 2, 6)], [_request(2, 4, None), _request(3, 1, 5)])]
    found = pa.Table.from_batches(list(cs._earliest_copies(batches))).to_pylist()
    assert [(r["request_id"], r["received_at"].second, r["card_id"]) for r in found] == [(1, 2, 6), (2, 4, None), (3, 1, 5)]


class _State:
    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_cards_that_share_an_entry_keep_their_own_balances():
    def charges(*rows):
        frame = pd.DataFrame([dict.fromkeys(cs.PASS_COLUMNS) | dict(zip(("request_id", "card", "amount_cents"), r)) for r in rows])
        return frame.assign(received_at=pd.Timestamp("2020-01-01"), has_card=frame["card"] > 0, opening_cents=100, credit_limit=5)

    state = _State()
    first, = cs._decide((0,), iter([charges((1, 7, 300), (2, 8, 100), (3, 7, 200), (4, 0, 900))]), state)
    assert dict(zip(first["request_id"], first["accepted"])) == {1: True, 2: True, 3: False, 4: True}
    second, = cs._decide((0,), iter([charges((5, 7, 100), (6, 8, 301))]), state)
    assert list(second["spent_cents"]) == [400, 200] and list(second["accepted"]) == [True, False]
