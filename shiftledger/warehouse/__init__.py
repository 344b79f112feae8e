"""Build the star schema from flat records, store it and keep it up to date."""
