"""Test sketches, sampling and search algorithms against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from salescube.analytics.baskets import approx_basket_percentiles
from salescube.analytics.previews import heavy_hitter_members, sampled_report_preview
from salescube.cubes.anomalies import unusual_cube_cells
from salescube.cubes.distinct import approx_customer_reach
from salescube.cubes.explanations import explain_sales_change
from salescube.cubes.planning import choose_cuboids, estimate_cuboid_sizes
from salescube.cubes.sql import NATURAL_KEYS
from salescube.plans.sql import STAR, build_cube_sql
from tests.comparison import rows, sql_rows
from tests.shops import sale, write_source_tables


@pytest.fixture(params=["medium_data", "awkward"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_cuboid_sizes_are_within_four_percent(spark, data):
    exact = dict(
        sql_rows(
            data,
            f"{STAR} SELECT gid, count(*) FROM ({build_cube_sql('counted', NATURAL_KEYS)}) GROUP BY gid",
        )
    )
    estimates = rows(estimate_cuboid_sizes(spark, data))
    assert [row[:2] for row in estimates] == [
        (gid, 8 - gid.bit_count()) for gid in range(256)
    ]
    assert [row[2] for row in estimates] == pytest.approx(
        [exact[gid] for gid in range(256)], rel=0.04
    )


def test_cuboid_selection_matches_greedy_reference(spark, data):
    cells_sql = f"SELECT grouping({NATURAL_KEYS}) AS gid FROM counted GROUP BY CUBE ({NATURAL_KEYS})"
    sizes = dict(
        sql_rows(data, f"{STAR} SELECT gid, count(*) FROM ({cells_sql}) GROUP BY gid")
    )
    cost = np.array(
        [
            [
                sizes[ancestor] if ancestor | gid == gid else math.inf
                for gid in range(256)
            ]
            for ancestor in range(256)
        ]
    )
    materialized, expected = [0], []
    for step in range(1, 11):
        total_cost, best_gid = min(
            (cost[[*materialized, gid]].min(axis=0).sum(), gid)
            for gid in sizes
            if gid not in materialized
        )
        materialized.append(best_gid)
        expected.append((step, best_gid, sizes[best_gid], total_cost))
    assert rows(choose_cuboids(spark, data)) == expected


def test_customer_reach_is_within_three_percent(spark, data):
    exact = sql_rows(
        data,
        f"""{STAR} SELECT category_id, year, grouping(category_id, year), count(*), count(DISTINCT customer_id)
        FROM sales JOIN products USING (product_id) GROUP BY CUBE (category_id, year)""",
    )
    estimates = {row[:4]: row[4] for row in rows(approx_customer_reach(spark, data))}
    assert estimates == pytest.approx({row[:4]: row[4] for row in exact}, rel=0.03)


def test_basket_percentiles_are_observed_values_within_rank_error(spark, data):
    baskets_sql = """SELECT channel_name, year, customer_id, employee_id, sold_at, sum(amount) AS worth
                 FROM sales GROUP BY ALL"""
    grouped_rows = sql_rows(
        data,
        f"{STAR} SELECT channel_name, year, list_sort(list(worth)) FROM ({baskets_sql}) GROUP BY ALL",
    )
    groups = {
        (channel, year, len(values)): values for channel, year, values in grouped_rows
    }
    result = rows(approx_basket_percentiles(spark, data))
    assert {row[:3] for row in result} == set(groups)
    for row in result:
        values = groups[row[:3]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.002 * len(values) + 1
                for rank in ranks
            )


def test_heavy_hitters_match_exact_counts(spark, data):
    exact = sql_rows(
        data,
        """SELECT name, value, count(*) FROM (UNPIVOT sale_records ON customer_id, product_id, employee_id)
        GROUP BY ALL HAVING count(*) * 200 >= (SELECT count(*) FROM sale_records)""",
    )
    assert rows(heavy_hitter_members(spark, data)) == sorted(exact)


def test_preview_is_within_sampling_error(spark, data, tmp_path):
    strata = sql_rows(
        data,
        f"""{STAR} SELECT category_id, year, count(*), sum(amount)::DECIMAL(18, 2), coalesce(stddev(amount), 0)
        FROM sales JOIN products USING (product_id) GROUP BY ALL ORDER BY ALL""",
    )
    preview = rows(sampled_report_preview(spark, data, str(tmp_path)))
    assert [row[:4] for row in preview] == [
        (*s[:3], min(s[2], max(100, math.ceil(s[2] / 100)))) for s in strata
    ]
    num_within_tolerance = 0
    for (*_, n, k, estimate), (*_, amount, stddev) in zip(preview, strata):
        assert k < n or estimate == amount
        num_within_tolerance += abs(
            estimate - amount
        ) <= 0.01 + 4 * n * stddev * math.sqrt((1 - k / n) / k)
    assert num_within_tolerance >= 0.9 * len(strata)
    total_weight = spark.read.parquet(str(tmp_path)).groupBy().sum("weight").first()[0]
    assert total_weight == pytest.approx(sum(stratum[2] for stratum in strata))


def write_monthly_sales_dataset(folder, get_sale_count) -> str:
    """Write two years of sales for three stores and three categories; ``get_sale_count`` gives each pair's monthly count."""
    rng, sales = random.Random(10), []
    for store, category, year, month in np.ndindex(3, 3, 2, 12):
        for _ in range(get_sale_count(store, category, 2024 + year, month + 1)):
            sold_at = datetime(
                2024 + year,
                month + 1,
                rng.randint(1, 28),
                rng.randrange(24),
                rng.randrange(60),
            )
            sales.append(
                sale(
                    len(sales),
                    sold_at,
                    rng.randint(1, 2),
                    category,
                    store,
                    1,
                    str(rng.randint(9, 11)),
                )
            )
    return write_source_tables(
        folder,
        sale_records=sales,
        products=[(n, n) for n in range(3)],
        product_variants=[(n, "food", n) for n in range(3)],
        employees=[(n, n) for n in range(3)],
        logins=[("made up", 1)],
    )


def get_flagged_cell_scores(spark, source: str) -> dict[tuple, float]:
    """Return the anomaly score of each flagged cell, keyed by (store, category, channel, year, month)."""
    flagged = unusual_cube_cells(spark, source).collect()
    assert all(row.type_name is None for row in flagged)
    return {
        (r.store_id, r.category_id, r.channel_name, r.year, r.month): r.score
        for r in flagged
    }


def test_flags_injected_spike_and_outage_but_not_shared_seasonality(spark, tmp_path):
    anomalies = {(0, 1, 2025, 3): 150, (2, 2, 2025, 8): 0}
    flagged = get_flagged_cell_scores(
        spark,
        write_monthly_sales_dataset(
            tmp_path, lambda *cell: anomalies.get(cell, 90 if cell[3] == 12 else 30)
        ),
    )
    spike_cells = {
        (0, 1, None, 2025, 3),
        (0, None, None, 2025, 3),
        (None, 1, None, 2025, 3),
    }
    assert {cell for cell, score in flagged.items() if score > 0} == spike_cells
    assert {cell for cell, score in flagged.items() if score < 0} == {
        (2, 2, None, 2025, 8)
    }


@pytest.mark.parametrize(
    "when", [(2025, 6), (2024, 2)], ids=["long history", "one month of history"]
)
def test_flags_spike_in_low_volume_store_but_not_stable_stores(spark, tmp_path, when):
    source = write_monthly_sales_dataset(
        tmp_path,
        lambda store, _, *year_month: 30 if store else 100 if year_month == when else 1,
    )
    assert set(get_flagged_cell_scores(spark, source)) == {(0, None, None, *when)}


def test_change_is_attributed_to_one_employee_and_a_four_dimensional_cell(
    spark, tmp_path
):
    sales = []
    for employee, product, customer, month, year in np.ndindex(4, 2, 2, 2, 2):
        factor = (
            3
            if employee == 0
            else 40 if (employee // 2, product, customer, month) == (1, 1, 1, 1) else 1
        )
        sold_at = datetime(2024 + year, month + 1, 1)
        sales.append(
            sale(
                len(sales),
                sold_at,
                customer,
                product,
                employee,
                10 * factor if year else 10,
            )
        )
    employees = [(n, n // 2) for n in range(4)]
    products = [(0, 0), (1, 1)]
    source = write_source_tables(
        tmp_path,
        sale_records=sales,
        products=products,
        employees=employees,
        logins=[("made up", 1)],
    )
    steps_df = explain_sales_change(spark, source)[
        "employee_id", "store_id", "category_id", "channel_name", "month"
    ]
    assert steps_df.collect() == [
        (None, 1, 1, "Loja Virtual", 2),
        (0, None, None, None, None),
        (None,) * 5,
    ]


def test_change_is_attributed_to_injected_cells_and_sums_to_total(spark, tmp_path):
    def get_sale_count(store: int, category: int, year: int, month: int) -> int:
        return (
            10
            if year == 2024
            else 40 if store == 1 else 0 if (category, month) == (2, 6) else 11
        )

    source = write_monthly_sales_dataset(tmp_path, get_sale_count)
    steps = explain_sales_change(spark, source, cells=2).orderBy("step").collect()
    assert [(s.store_id, s.category_id, s.month) for s in steps] == [
        (1, None, None),
        (None, 2, 6),
        (None, None, None),
    ]
    assert [s.growth for s in steps] == pytest.approx([3, -1, 0.1], abs=0.05)
    [(total_change,)] = sql_rows(
        source, f"{STAR} SELECT sum(if(year = 2025, amount, -amount)) FROM counted"
    )
    assert sum(s.change for s in steps) == Decimal(total_change)
