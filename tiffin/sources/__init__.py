"""The eight source feeds, and readers for Parquet extracts, databases, document exports and paginated endpoints."""
