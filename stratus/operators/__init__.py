"""Lazy DataFrame operators: normalisation, baselines and flags, live scoring, reports."""
