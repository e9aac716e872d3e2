"""Registry of built-in queries by name. Each takes a SparkSession and an input directory."""

from fleetflow.analytics import backtests, fleet_size, patterns
from fleetflow.models import scoring, selection, training
from fleetflow.network import districts, paths
from fleetflow.operators import (
    allocation,
    balance,
    flows,
    quality,
    reports,
    routes,
    stock_allocation,
    trips,
)
from fleetflow.plans import (
    daily,
    deployment,
    forecasts,
    history,
    maintenance,
    publishing,
    route_pairs,
)

QUERIES = {
    "rank_donors": allocation.rank_donors,
    "allocate_nearest": allocation.allocate_nearest,
    "unmet_deficit": allocation.unmet_deficit,
    "donor_overcommitment": allocation.donor_overcommitment,
    "observed_zone_balance": balance.observed_zone_balance,
    "zone_surplus": balance.zone_surplus,
    "zone_deficit": balance.zone_deficit,
    "zero_filled_balance": balance.zero_filled_balance,
    "deficit_queue": balance.deficit_queue,
    "hourly_flows": flows.hourly_flows,
    "forecast_flows": flows.forecast_flows,
    "hourly_zone_demand": flows.hourly_zone_demand,
    "hourly_zone_supply": flows.hourly_zone_supply,
    "describe_trips": quality.describe_trips,
    "delivery_lateness": quality.delivery_lateness,
    "outlier_trips": quality.outlier_trips,
    "validate_forecast": quality.validate_forecast,
    "validate_stored_orders": quality.validate_stored_orders,
    "zone_status": reports.zone_status,
    "rebalancing_distance": reports.rebalancing_distance,
    "replan_order_changes": reports.replan_order_changes,
    "zone_balance_series": reports.zone_balance_series,
    "deployment_schedule": reports.deployment_schedule,
    "observed_deployment_schedule": reports.observed_deployment_schedule,
    "planning_routes": routes.planning_routes,
    "route_durations": routes.route_durations,
    "reconcile_uploaded_routes": routes.reconcile_uploaded_routes,
    "zone_borough_lookup": routes.zone_borough_lookup,
    "allocate_depleting_stock": stock_allocation.allocate_depleting_stock,
    "compare_allocation_policies": stock_allocation.compare_allocation_policies,
    "preview_clean_trips": trips.preview_clean_trips,
    "trips_to_deployment": daily.trips_to_deployment,
    "setup_warehouse": deployment.setup_warehouse,
    "refresh_balance_snapshots": deployment.refresh_balance_snapshots,
    "plan_deployment": deployment.plan_deployment,
    "allocate_least_distance": deployment.allocate_least_distance,
    "export_schedule_csv": deployment.export_schedule_csv,
    "plan_with_carry_over": deployment.plan_with_carry_over,
    "plan_from_stored_routes": deployment.plan_from_stored_routes,
    "report_stored_plan": deployment.report_stored_plan,
    "forecast_from_recent_demand": forecasts.forecast_from_recent_demand,
    "build_route_distances": history.build_route_distances,
    "route_distances_strict": history.route_distances_strict,
    "quarantine_raw_trips": history.quarantine_raw_trips,
    "publish_history_views": history.publish_history_views,
    "hourly_route_demand": history.hourly_route_demand,
    "hourly_route_supply": history.hourly_route_supply,
    "merge_uploaded_routes": maintenance.merge_uploaded_routes,
    "publish_lasting_warehouse": publishing.publish_lasting_warehouse,
    "route_pair_surplus": route_pairs.route_pair_surplus,
    "route_pair_deficit": route_pairs.route_pair_deficit,
    "validate_scoring_input": scoring.validate_scoring_input,
    "score_demand": scoring.score_demand,
    "score_requests": scoring.score_requests,
    "forecast_route_demand": scoring.forecast_route_demand,
    "select_demand_model": selection.select_demand_model,
    "train_demand_model": training.train_demand_model,
    "train_zone_demand_model": training.train_zone_demand_model,
    "forecast_error_by_horizon": training.forecast_error_by_horizon,
    "train_duration_model": training.train_duration_model,
    "predict_deficit_risk": training.predict_deficit_risk,
    "cluster_zone_profiles": training.cluster_zone_profiles,
    "forecast_accuracy": backtests.forecast_accuracy,
    "order_backtest": backtests.order_backtest,
    "arrival_hour_error": backtests.arrival_hour_error,
    "seasonal_backtest": backtests.seasonal_backtest,
    "zone_vehicle_stock": fleet_size.zone_vehicle_stock,
    "vehicles_in_transit": fleet_size.vehicles_in_transit,
    "zone_demand_grid": patterns.zone_demand_grid,
    "weekly_demand_profile": patterns.weekly_demand_profile,
    "top_routes_per_zone": patterns.top_routes_per_zone,
    "route_asymmetry": patterns.route_asymmetry,
    "deficit_streaks": patterns.deficit_streaks,
    "demand_surges": patterns.demand_surges,
    "borough_flows": patterns.borough_flows,
    "borough_demand_rollup": patterns.borough_demand_rollup,
    "approx_route_duration_quantiles": patterns.approx_route_duration_quantiles,
    "approx_active_routes": patterns.approx_active_routes,
    "approx_busiest_routes": patterns.approx_busiest_routes,
    "service_districts": districts.service_districts,
    "shortest_zone_paths": paths.shortest_zone_paths,
    "reachable_zone_groups": paths.reachable_zone_groups,
    "fleet_steady_state": paths.fleet_steady_state,
}
