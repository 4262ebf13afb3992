"""Predict payment offer acceptance from customer snapshots and monthly loan histories."""

__version__ = "0.1.0"
