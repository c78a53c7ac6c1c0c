"""Column expressions shared by the jobs: months, missing values and durations."""
