"""The jobs: each builds a DataFrame plan from stored tables (or from another
job's output) and, where the job publishes something, writes it."""
