"""End-to-end jobs: each reads and validates its input, then writes its output and a report."""
