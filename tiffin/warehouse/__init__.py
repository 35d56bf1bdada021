"""Warehouse table definitions and the jobs that load the staging, detail and reporting layers."""
