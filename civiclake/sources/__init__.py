"""Data sources and sinks: the paginated API, the lake, the warehouse and CSV files."""
