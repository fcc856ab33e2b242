"""Each job against its reference SQL, run by DuckDB over the same extracts."""

import pytest

from compare import compare, duck_rows
from yardlens.plans import (
    basket_reports,
    feature_tables,
    io_jobs,
    model_runs,
    sales_reports,
    stream_jobs,
    yard_reports,
)
from yardlens.plans.reference_sql import reference_sql

JOBS = {
    "daily_sales": sales_reports.daily_sales,
    "pos_lines": sales_reports.pos_lines,
    "gate_visits_daily": sales_reports.gate_visits_daily,
    "monthly_part_sales": sales_reports.monthly_part_sales,
    "vehicle_stays": yard_reports.vehicle_stays,
    "mean_stay": yard_reports.mean_stay,
    "date_spine": yard_reports.date_spine,
    "yard_days_by_type": yard_reports.yard_days_by_type,
    "presence_features": yard_reports.presence_features,
    "presence_count_model": yard_reports.presence_count_model,
    "presence_count_year_model": yard_reports.presence_count_year_model,
    "presence_count_year_model_price": yard_reports.presence_count_year_model_price,
    "presence_modes": yard_reports.presence_modes,
    "sales_vs_yard_daily": yard_reports.sales_vs_yard_daily,
    "baskets": basket_reports.baskets_report,
    "basket_counts": basket_reports.basket_counts,
    "top_baskets": basket_reports.top_baskets,
    "basket_size_distribution": basket_reports.basket_size_distribution,
    "pair_counts": basket_reports.pair_counts,
    "pair_count_report": basket_reports.pair_count_report,
    "directed_pairs": basket_reports.directed_pairs,
    "part_totals": basket_reports.part_totals,
    "enrich_lines": basket_reports.enrich_lines,
    "pair_affinity_report": basket_reports.pair_affinity_report,
    "part_top_partners": basket_reports.part_top_partners,
    "part_mean_price": basket_reports.part_mean_price,
    "transaction_pair_value": basket_reports.transaction_pair_value,
    "complete_added_value": basket_reports.complete_added_value,
    "pooled_pair_value": basket_reports.pooled_pair_value,
    "feature_popularity": feature_tables.feature_popularity,
    "popularity_quantile": feature_tables.popularity_quantile,
    "prune_rare_features": feature_tables.prune_rare_features,
    "top_features": feature_tables.top_features,
    "top_features_price": feature_tables.top_features_price,
    "year_model_sales_lift": yard_reports.year_model_sales_lift,
    "stay_survival": yard_reports.stay_survival,
    "revenue_change_by_part": sales_reports.revenue_change_by_part,
    "part_demand_by_vehicle": yard_reports.part_demand_by_vehicle,
    "daily_sales_reconciliation": sales_reports.daily_sales_reconciliation,
    "catalogue_name_map": sales_reports.catalogue_name_map,
    "standardize_features": feature_tables.standardize_features,
    "train_test_split": feature_tables.train_test_split,
    "neg_mape_baseline": feature_tables.neg_mape_baseline,
    "daily_sales_stream": stream_jobs.daily_sales_stream,
    "part_totals_stream": stream_jobs.part_totals_stream,
    "basket_counts_stream": stream_jobs.basket_counts_stream,
    "pos_lines_stream": stream_jobs.pos_lines_stream,
    "vehicle_stays_stream": stream_jobs.vehicle_stays_stream,
    "csv_sink": io_jobs.csv_sink,
    "json_snapshot": io_jobs.json_snapshot,
    "presence_binary_snapshot": io_jobs.presence_binary_snapshot,
    "presence_count_snapshot": io_jobs.presence_count_snapshot,
    "tuning_results_sink": model_runs.tuning_results_sink,
}

# Receipt-line jobs, cheap enough to also run on the table copy with nulls and repeats.
ODD = [
    "daily_sales", "pos_lines", "gate_visits_daily", "monthly_part_sales", "vehicle_stays", "mean_stay",
    "yard_days_by_type", "presence_features", "sales_vs_yard_daily", "baskets", "basket_counts", "top_baskets",
    "basket_size_distribution", "pair_counts", "pair_count_report", "part_totals", "enrich_lines",
    "pair_affinity_report", "part_top_partners", "part_mean_price", "transaction_pair_value",
    "complete_added_value", "pooled_pair_value", "neg_mape_baseline",
    "year_model_sales_lift", "daily_sales_reconciliation", "catalogue_name_map",
    "stay_survival", "revenue_change_by_part", "part_demand_by_vehicle",
]


def check(spark, data_dir, name):
    df = JOBS[name](spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(data_dir, reference_sql()[name])
    problems = compare(rows, df.columns, cols, expected)
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf_small, name):
    check(spark, sf_small, name)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
