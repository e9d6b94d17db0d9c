"""Column expressions shared by the jobs: ticker rules, epoch dates, tags."""
