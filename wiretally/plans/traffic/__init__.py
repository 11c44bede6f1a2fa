"""Traffic volume analyses for dashboards, rankings and capacity planning."""
