"""Check that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from deskmart.operators import telemetry as operators
from deskmart.queries import kpis, telemetry
from deskmart.queries.inputs_sql import APP_EVENTS, VISITS
from tests.comparison import run_sql


def test_approx_active_customers_are_within_five_percent(spark, large_data):
    _, exact = run_sql(
        f"""WITH {VISITS}
        SELECT day, count(*), count(DISTINCT id_cliente)
        FROM (SELECT DISTINCT process_day AS day FROM visits) JOIN visits ON day - process_day BETWEEN 0 AND 30
        GROUP BY day ORDER BY day""",
        large_data,
    )
    estimates = sorted(kpis.approx_active_customers_30d(spark, large_data).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert all(
        abs(actual[2] - expected[2]) <= 0.05 * expected[2]
        for actual, expected in zip(estimates, exact)
    )


def test_approx_percentiles_are_observed_values_within_rank_error_bound(
    spark, large_data
):
    _, exact = run_sql(
        f"""WITH {APP_EVENTS} SELECT plataforma, event_name, list(latencia_ms ORDER BY latencia_ms)
        FROM app_events WHERE latencia_ms IS NOT NULL GROUP BY ALL""",
        large_data,
    )
    estimates = {
        row[:2]: row[2:]
        for row in telemetry.approx_latency_percentiles(spark, large_data).collect()
    }
    assert len(estimates) == len(exact)
    for platform, event_name, latencies in exact:
        n, *quantiles = estimates[platform, event_name]
        assert n == len(latencies)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect_left(latencies, value) + 1, bisect_right(latencies, value) + 1
            )
            assert any(abs(rank - probability * n) <= 0.001 * n + 1 for rank in ranks)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(400_000, numPartitions=20).selectExpr(
        """CASE WHEN id % 2 = 1 THEN NULL WHEN id % 400 = 2 THEN 'just in' WHEN id % 510 = 4 THEN 'just out'
                WHEN id % 6 = 0 THEN 'walk-in' ELSE string(id) END AS id_cliente"""
    )
    exact = dict(
        events.dropna().groupBy("id_cliente").count().filter("count >= 1000").collect()
    )
    heavy_hitters = operators.heavy_hitter_customers(events).collect()
    assert (
        {row.id_cliente for row in heavy_hitters}
        == set(exact)
        == {"just in", "walk-in"}
    )
    assert all(
        row.total_events == 200_000 and abs(row.n_events - exact[row.id_cliente]) <= 200
        for row in heavy_hitters
    )
