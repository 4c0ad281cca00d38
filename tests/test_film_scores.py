"""Scores of users against groups of films with equal features."""

import pyarrow as pa

from loom.plans.movies import _signature_scorer


def test_users_are_scored_from_arrow_batches():
    seen = pa.array([[{"sig_id": 4, "h": 1}], []], pa.list_(pa.struct([("sig_id", pa.int64()), ("h", pa.int64())])))
    profile = pa.array([[{"fi": 0, "w": 1.0}], []], pa.list_(pa.struct([("fi", pa.int32()), ("w", pa.float64())])))
    users = pa.RecordBatch.from_arrays([pa.array([10, 11]), seen, profile], names=["user_id", "seen", "profile"])
    score = _signature_scorer(["Drama", "War"], [(7, ["War"], False, 1), (4, ["Drama"], False, 2)], 1)
    got = [row for batch in score([users]) for row in batch.to_pylist()]
    assert got == [{"user_id": 10, "sig_id": 4, "score": 1.0, "need": 2},
                   {"user_id": 11, "sig_id": 4, "score": 0.0, "need": 1},
                   {"user_id": 11, "sig_id": 7, "score": 0.0, "need": 1}]
