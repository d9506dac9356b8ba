"""Least-squares models: training, scoring, persistence and evaluation."""
