"""DataFrame transformations. Operators do not handle storage paths or publish output.

By convention, a `raw` parameter has the eight raw line columns and `lines` has the 22 cleaned ones.
"""
