"""Reusable DataFrame operators. They take column names as parameters and contain no business logic."""
