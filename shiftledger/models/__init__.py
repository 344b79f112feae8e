"""Statistical and machine learning models of breakdowns, effectiveness and sensor readings."""
