"""Structured Streaming jobs that keep tables current as records, files and signals arrive.

Corrections and signals count however late they come, so no watermark may drop them, and state in
the engine could never be released. These jobs keep their state in tables partitioned by date
instead. A micro-batch reads only the days that it touches and writes only the rows it changes.
"""
