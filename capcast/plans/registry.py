"""Name → query function, for command-line runs and tests."""

from __future__ import annotations

from capcast.streaming import hourly_usage, landing_ingest, meter_dedup
from capcast.plans import (api, baselines, capacity, dashboard, forecasts, layers, regional, reports, series_views,
                           )

QUERIES = {
    "moving_average_backtest": baselines.moving_average_backtest,
    "forecast_error_metrics": baselines.forecast_error_metrics,
    "best_baseline_window": baselines.best_baseline_window,
    "region_daily_demand": baselines.region_daily_demand,
    "region_moving_average_backtest": baselines.region_moving_average_backtest,
    "accuracy_monitor": baselines.accuracy_monitor,
    "holdout_split": series_views.holdout_split,
    "series_tail": series_views.series_tail,
    "moving_average_features": series_views.moving_average_features,
    "lag_features": series_views.lag_features,
    "weekly_growth": series_views.weekly_growth,
    "seasonality_factor": series_views.seasonality_factor,
    "series_normalization": series_views.series_normalization,
    "calendar_alignment": series_views.calendar_alignment,
    "demand_anomaly_flags": series_views.demand_anomaly_flags,
    "series_profile": series_views.series_profile,
    "demand_breakdown_cube": reports.demand_breakdown_cube,
    "weekly_demand_trend": reports.weekly_demand_trend,
    "monthly_demand_trend": reports.monthly_demand_trend,
    "demand_yoy_growth": reports.demand_yoy_growth,
    "storage_monthly_rollup": reports.storage_monthly_rollup,
    "gold_build": reports.gold_build,
    "monthly_feature_means": reports.monthly_feature_means,
    "indicator_latest_vintage": reports.indicator_latest_vintage,
    "feed_quality_report": reports.feed_quality_report,
    "demand_restatement_audit": reports.demand_restatement_audit,
    "region_name_variants": reports.region_name_variants,
    "capacity_asof_daily": capacity.capacity_asof_daily,
    "capacity_utilization_daily": capacity.capacity_utilization_daily,
    "api_payload_ingest": api.api_payload_ingest,
    "api_records_hourly": api.api_records_hourly,
    "api_error_report": api.api_error_report,
    "consumption_multi_source": api.consumption_multi_source,
    "daily_compute_model_comparison": forecasts.daily_compute_model_comparison,
    "daily_storage_model_comparison": forecasts.daily_storage_model_comparison,
    "monthly_storage_model_comparison": forecasts.monthly_storage_model_comparison,
    "compute_forecast_30d": forecasts.compute_forecast_30d,
    "storage_forecast_12m": forecasts.storage_forecast_12m,
    "tree_model_scorecard": forecasts.tree_model_scorecard,
    "auto_arima_backtest": forecasts.auto_arima_backtest,
    "seasonal_arima_backtest": forecasts.seasonal_arima_backtest,
    "holt_winters_backtest": forecasts.holt_winters_backtest,
    "holt_trend_monthly_backtest": forecasts.holt_trend_monthly_backtest,
    "random_forest_backtest": forecasts.random_forest_backtest,
    "boosted_trees_backtest": forecasts.boosted_trees_backtest,
    "additive_monthly_backtest": forecasts.additive_monthly_backtest,
    "region_model_comparison": forecasts.region_model_comparison,
    "capacity_requirement": forecasts.capacity_requirement,
    "published_forecast_union": forecasts.published_forecast_union,
    "silver_cleaning": layers.silver_cleaning,
    "demand_merge_upsert": layers.demand_merge_upsert,
    "incremental_landing_ingest": landing_ingest.incremental_landing_ingest,
    "meter_stream_dedup": meter_dedup.meter_stream_dedup,
    "late_tolerant_hourly_usage": hourly_usage.late_tolerant_hourly_usage,
    "model_ranking": forecasts.model_ranking,
    "capacity_runway": forecasts.capacity_runway,
    "capacity_headroom_monthly": capacity.capacity_headroom_monthly,
    "compute_forecast_intervals": forecasts.compute_forecast_intervals,
    "late_rows_dropped": hourly_usage.late_rows_dropped,
    "region_gold_build": regional.region_gold_build,
    "region_compute_forecast_30d": regional.region_compute_forecast_30d,
    "region_storage_forecast_12m": regional.region_storage_forecast_12m,
    "region_monthly_storage_comparison": regional.region_monthly_storage_comparison,
    "region_tree_scorecard": regional.region_tree_scorecard,
    "best_model_forecast_30d": forecasts.best_model_forecast_30d,
    "published_forecast_backtest": forecasts.published_forecast_backtest,
    "new_cluster_backtest": forecasts.new_cluster_backtest,
    "dashboard_refresh": dashboard.dashboard_refresh,
}
