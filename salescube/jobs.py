"""Job registry for ``salescube run``. Each job is called as ``job(spark, source, ...)`` and returns a DataFrame."""

from salescube.analytics import baskets, customers, previews, products, stores
from salescube.changes import aggregates, feed, ledger, months
from salescube.cubes import (
    anomalies,
    distinct,
    explanations,
    on_demand,
    other_facts,
    planning,
    sales_cubes,
    stored,
)
from salescube.models import demand, product_types, recommendations, retention, segments
from salescube.plans import sales, star
from salescube.quality import constraints, reconciliation, suspects
from salescube.reports import ad_hoc, by_name, hierarchies, periods, staff, standard
from salescube.warehouse import dimensions, drills, load, members

_JOBS = (
    sales.atomic_sales,
    sales.product_types,
    star.keyed_sales,
    load.refresh_warehouse,
    load.refresh_keeping_keys,
    load.refresh_overlap_warnings,
    drills.resume_refresh,
    drills.reset_warehouse,
    drills.reclaim_old_loads,
    drills.export_to_database,
    dimensions.dim_category,
    dimensions.dim_employee,
    dimensions.dim_customer,
    dimensions.dim_store,
    dimensions.small_dimensions,
    members.upsert_dim_employee,
    members.inferred_customer_members,
    members.employee_role_history,
    standard.sales_by_type_category,
    standard.sales_by_employee_month,
    standard.sales_by_employee,
    standard.sales_by_employee_store,
    standard.sales_by_customer_month,
    standard.sales_by_customer_channel_month,
    standard.report_pack,
    by_name.publish_sql_tables,
    hierarchies.employee_time_rollup,
    hierarchies.geography_rollup,
    hierarchies.product_drilldown,
    periods.month_crosstab,
    periods.store_time_comparison,
    ad_hoc.query_source_files,
    staff.customers_served,
    staff.monthly_commission,
    sales_cubes.full_cube,
    sales_cubes.partial_cube,
    sales_cubes.iceberg_cube,
    sales_cubes.closed_cube,
    on_demand.grand_total,
    on_demand.cuboid_on_demand,
    stored.slice_cube_by_nulls,
    stored.answer_from_summary,
    distinct.distinct_customer_cube,
    distinct.approx_customer_reach,
    planning.estimate_cuboid_sizes,
    planning.choose_cuboids,
    anomalies.unusual_cube_cells,
    explanations.explain_sales_change,
    other_facts.purchases_cube,
    other_facts.cube_other_star,
    constraints.check_primary_keys,
    constraints.check_foreign_keys,
    constraints.check_not_null,
    constraints.check_bounds,
    reconciliation.reconcile_cube,
    reconciliation.extract_loss_audit,
    reconciliation.late_entry_audit,
    reconciliation.unused_dimension_members,
    suspects.double_rung_sales,
    suspects.sales_outside_employment,
    suspects.misplaced_price_sales,
    suspects.match_returns,
    suspects.duplicate_customers,
    feed.load_sale_feed,
    ledger.merge_sale_feed,
    months.restate_changed_months,
    aggregates.incremental_cube_update,
    aggregates.diff_warehouse_loads,
    customers.top_customers_per_store,
    customers.customer_rfm_scores,
    customers.cohort_retention,
    customers.channel_at_sale_time,
    customers.customer_households,
    products.product_abc_classes,
    products.sales_vs_purchases,
    products.margin_at_last_cost,
    products.stock_shortfall_periods,
    products.month_end_stock_value,
    baskets.basket_product_pairs,
    baskets.frequent_category_sets,
    baskets.approx_basket_percentiles,
    stores.store_hierarchy,
    stores.store_hierarchy_sales,
    previews.heavy_hitter_members,
    previews.sampled_report_preview,
    product_types.predict_product_type,
    demand.forecast_category_demand,
    retention.predict_customer_return,
    segments.segment_customers,
    recommendations.recommend_products,
)

JOBS = {job.__name__: job for job in _JOBS}
