"""Structured Streaming jobs over export files, movements and the message feed.

Legs can be recorded weeks late and must still be billed, so these jobs do not use watermarks. Late data is
never dropped, and results are independent of input order and batch boundaries. The trade-off is that
state grows with the number of keys, so `offblock.session` configures the RocksDB state store.
"""
