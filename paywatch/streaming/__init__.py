"""Continuously maintained monitors over the ledger read as a stream."""
