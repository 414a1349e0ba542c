"""Streaming jobs that incrementally update tables as uploads arrive.

Uploads can arrive weeks late and must still be included, so no stream uses a watermark. Every
result is a sum or minimum per key, independent of micro-batch boundaries and arrival order.
"""
