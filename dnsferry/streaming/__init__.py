"""Structured Streaming jobs that consume an inbox of hourly log deliveries.

Each job produces the same result regardless of micro-batch boundaries or restarts.
"""
