"""Test physical plan properties that only matter on large inputs."""

import re

import pytest

from salescube.jobs import JOBS
from salescube.operators import skew
from salescube.plans.star import REPORTS

CUBE_JOBS = ["full_cube", "closed_cube", "distinct_customer_cube"]


@pytest.fixture
def plan_of(large, small_data, capsys):
    def explain(name: str) -> str:
        JOBS[name](large, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [*REPORTS, *CUBE_JOBS, "customers_served", "atomic_sales", "monthly_commission"],
)
def test_large_input_plans_avoid_python_and_non_scalable_operators(plan_of, name):
    assert not re.findall(
        "Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan_of(name)
    )


def test_reports_prune_unused_columns(plan_of):
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan_of("sales_by_employee")))
    assert "unit_price" in read_schemas
    assert not re.findall(
        "customer_id|sold_at|tax_id|detail|product_name", read_schemas
    )


def test_joined_tables_are_scanned_once(plan_of):
    assert len(re.findall("Location: .*logins", plan_of("atomic_sales"))) == 1
    commission_plan = plan_of("monthly_commission")
    assert (
        len(re.findall("Location: .*sale_records", commission_plan)) == 1
        and "Window" not in commission_plan
    )


def test_hot_keys_are_sampled_once_for_all_joins(large, small_data, monkeypatch):
    sample_calls, original_sample = [], skew._sample
    monkeypatch.setattr(
        skew,
        "_sample",
        lambda df, size: sample_calls.append(size) or original_sample(df, size),
    )
    JOBS["atomic_sales"](large, small_data)
    assert len(sample_calls) == 1


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "GreaterThan(quantity,0)" in plan_of("cohort_retention")


def test_top_customers_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_customers_per_store"))
