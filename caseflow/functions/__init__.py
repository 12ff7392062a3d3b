"""Column expressions: time parsing, durations, labels and small helpers."""
