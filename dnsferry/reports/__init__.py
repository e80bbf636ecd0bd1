"""Reports on data quality, tenant traffic and threats.

To limit skew, each report pre-aggregates by a fine-grained key. Rows for a hot origin, name or tenant are
combined map-side and never all shuffled to a single task.
"""
