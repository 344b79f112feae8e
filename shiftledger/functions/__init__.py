"""Column expressions for measures, dates, plant-local time and record fields."""
