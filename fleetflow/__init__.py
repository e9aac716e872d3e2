"""Trip-demand analytics and fleet rebalancing on Apache Spark."""
