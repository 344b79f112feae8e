"""Pre-load source checks and post-load warehouse validation. Each check returns a report."""
