"""Data quality checks and repairs for warehouse tables."""
