"""Typed readers for the input tables and the derived inputs shared by jobs."""
