"""The report on a merge by day, and the law that the merged table equals a full rebuild."""

from sluice.queries.current import scd1_current_state
from sluice.queries.runs import upsert_touched_days


def test_report_adds_up(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {r.sale_date: r for r in upsert_touched_days(spark, root).collect()}
    newest = max(found)
    state = {r.sale_date: r["count"] for r in scd1_current_state(spark, root).groupBy("sale_date").count().collect()}
    assert {d: r.rows_after for d, r in found.items() if r.rows_after} == state
    for day, r in found.items():
        assert r.touched == (day == newest or r.replaced > 0)
        assert r.rows_before == (0 if day == newest else r.rows_after + r.replaced)
    assert any(r.touched for d, r in found.items() if d != newest) and not all(r.touched for r in found.values())
