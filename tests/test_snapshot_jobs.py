"""Jobs over the sf0.01 snapshot and its odd copy: SQL statements and the laws the results obey."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from sluice.queries import current, deliveries, loads
from tests.compare import assert_same_rows

ORACLES = {
    "ledger_from_markers": (loads.ledger_from_markers, loads.LEDGER_FROM_MARKERS_SQL),
    "marker_load_reconcile": (loads.marker_load_reconcile, loads.MARKER_LOAD_RECONCILE_SQL),
}


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else \
        os.path.join(data_dir, "odd")


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf, name):
    job, sql = ORACLES[name]
    assert_same_rows(job(spark, sf).toPandas(), _duck(sf).execute(sql).df())


@pytest.mark.parametrize("root_name", ["sf", "odd"])
def test_merge_classes_cover_every_data_line(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    per_day = {r.sale_date: r for r in deliveries.updates_inserts_by_date(spark, root).collect()}
    lines = deliveries.read_all_folders(spark, root).groupBy("batch_date").count().collect()
    assert {r.batch_date: r["count"] for r in lines} == {d: r.data_lines for d, r in per_day.items()}
    assert all(r.inserts + r.updates == r.data_lines for r in per_day.values())
    null_rows = deliveries.null_key_rows(spark, root).count()
    state = current.current_state(spark, root)
    assert state.filter(F.col("order_id").isNull()).count() == null_rows
    keyed = state.filter(F.col("order_id").isNotNull())
    assert keyed.count() == keyed.select("order_id").distinct().count()
    inserts = sum(r.inserts - r.null_keys for r in per_day.values())
    assert inserts == keyed.count()


def test_watermark_is_the_latest_day_with_data(spark, sf):
    lines = deliveries.read_all_folders(spark, sf).agg(F.max("batch_date")).first()[0]
    assert current.watermark_max(spark, sf).first().max_date == lines


def test_clamp_audit_adds_up_to_the_lines(spark, sf):
    audit = deliveries.discount_clamp_audit(spark, sf).collect()
    per_day = {r.sale_date: r.data_lines for r in deliveries.updates_inserts_by_date(spark, sf).collect()}
    for r in audit:
        assert r.below_zero + r.above_one + r.nan + r.null_value + r.defaulted + r.in_range == per_day[r.sale_date]


def test_heavy_customers_against_exact_counts(spark, sf):
    rows = deliveries.transform_batch(spark, sf).filter(F.col("customer_id").isNotNull())
    total = rows.count()
    exact = {r.customer_id: r["count"] for r in rows.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.lines for r in deliveries.approx_heavy_customers(spark, sf).collect()}
    assert "CU-0004471" in got
    assert {c for c, n in exact.items() if n > 0.01 * total} <= set(got)
    assert all(exact[c] >= 0.009 * total and abs(n - exact[c]) <= 0.001 * total for c, n in got.items())


def test_quantiles_within_rank_error(spark, sf):
    state = current.current_state(spark, sf).filter(F.col("total").isNotNull()).withColumn(
        "category", F.lower(F.trim("category")))
    got = {r.category: r for r in current.approx_total_quantiles(spark, sf).collect()}
    for cat, rows in state.groupBy("category").agg(F.sort_array(F.collect_list("total")).alias("t")).collect():
        n = len(rows)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
            value = got[cat][name]
            ranks = [i + 1 for i, v in enumerate(rows) if v == value]
            target = -(-q * n // 1)
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_customers_within_five_percent(spark, sf):
    gold = deliveries.transform_batch(spark, sf).filter(F.col("customer_id").isNotNull())
    exact = {r.sale_date: r.n for r in gold.groupBy("sale_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in deliveries.approx_distinct_customers_daily(spark, sf).collect():
        assert abs(r.customers - exact[r.sale_date]) <= 0.05 * exact[r.sale_date]


def test_incremental_after_partial_bootstrap_equals_full_bootstrap(spark, data_dir):
    import datetime as dt

    from sluice.queries.runs import new_job, source_until
    from sluice.sources import Snapshot

    small = os.path.join(data_dir, "sf0.001")
    full = new_job(spark, "law_full")
    full.run(Snapshot(spark, small).deliveries())
    step = new_job(spark, "law_step")
    step.run(source_until(spark, small, until=dt.date(2025, 1, 31)))
    step.run(Snapshot(spark, small).deliveries())
    cols = ["order_id", "customer_id", "total", "final_price", "sale_date", "promo_code", "sales_channel"]
    assert_same_rows(step.silver.read().select(*cols).toPandas(), full.silver.read().select(*cols).toPandas())
    assert_same_rows(step.gold().toPandas(), full.gold().toPandas())
    assert_same_rows(step.warehouse.rows().toPandas(), full.warehouse.rows().toPandas())
    assert step.ledger.days("sales") == full.ledger.days("sales")
