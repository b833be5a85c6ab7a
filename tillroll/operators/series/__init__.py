"""Time series of sale invoices: daily counts, interarrival times, activity states and forecasts.

Operators process any number of series at once. Windows are partitioned by series, so a partition
has at most one row per calendar day regardless of invoice volume.
"""
