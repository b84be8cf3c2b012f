"""Column expressions for parsing raw text, calculating delays and computing surcharges.

All are native Spark expressions that never raise on malformed input and do not depend on
the session time zone.
"""
