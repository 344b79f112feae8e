"""Effectiveness, downtime, maintenance and schedule analytics that return DataFrames."""
