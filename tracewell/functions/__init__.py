"""Column expressions shared by the jobs: text cleaning, rule matching, rounding."""
