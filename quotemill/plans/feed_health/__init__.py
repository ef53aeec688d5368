"""Feed health metrics and the impact of data quality issues on reports."""
