"""Distributed building blocks reused by several jobs."""
