"""Properties of the upsert, checked against a brute-force model on generated batches."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.operators.merge import duplicate_keys, latest_per_key, matched_updates, scd1_merge, unmatched_inserts

SCHEMA = "order_id bigint, sale_date date, total double"
DAYS = [dt.date(2025, 1, d) for d in range(1, 5)]

# A batch: rows of (key or None, day index, total); keys repeat only across days.
batches = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.integers(0, 3),
                             st.floats(0, 100, allow_nan=False)), max_size=12)


def _dedupe(rows):
    seen, out = set(), []
    for k, d, t in rows:
        if k is not None and (k, d) in seen:
            continue
        seen.add((k, d))
        out.append((k, DAYS[d], t))
    return out


def _model(rows):
    """Apply each day in date order with a dictionary: replace by key, append NULL keys."""
    state, nulls = {}, []
    for day in DAYS:
        for k, d, t in rows:
            if d != day:
                continue
            if k is None:
                nulls.append((k, d, t))
            else:
                state[k] = (k, d, t)
    return sorted(state.values()) + sorted(nulls, key=lambda r: (r[1], r[2]))


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    keyed = sorted(r for r in rows if r[0] is not None)
    return keyed + sorted((r for r in rows if r[0] is None), key=lambda r: (r[1], r[2]))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches)
def test_one_pass_equals_merging_day_by_day(spark, rows):
    rows = _dedupe(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    assert _rows(latest_per_key(df)) == _model(rows)
    state = None
    for day in DAYS:
        batch = df.filter(df.sale_date == day)
        state = batch if state is None else scd1_merge(state, batch)
    assert _rows(state) == _model(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches, batches)
def test_merging_a_keyed_batch_twice_equals_once(spark, target, source):
    t = spark.createDataFrame(_dedupe(target), SCHEMA)
    s_rows = [r for r in _dedupe(source) if r[0] is not None]
    seen, uniq = set(), []
    for r in s_rows:
        if r[0] not in seen:
            seen.add(r[0])
            uniq.append(r)
    s = spark.createDataFrame(uniq, SCHEMA)
    once = scd1_merge(t, s)
    assert _rows(scd1_merge(once, s)) == _rows(once)
    assert matched_updates(t, s).count() + unmatched_inserts(t, s).count() == s.count()


def test_duplicate_keys_ignore_nulls(spark):
    df = spark.createDataFrame([(1, DAYS[0], 1.0), (1, DAYS[0], 2.0), (None, DAYS[0], 1.0), (None, DAYS[0], 1.0)],
                               SCHEMA)
    assert [(r.order_id, r.n) for r in duplicate_keys(df, ["order_id"]).collect()] == [(1, 2)]
