"""Batch entry points: each takes its inputs, runs the plans and publishes the results."""
