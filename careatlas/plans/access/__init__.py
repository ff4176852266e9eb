"""Primary care access reports for planners and the dashboard."""
