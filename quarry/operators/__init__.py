"""Reusable DataFrame operators (cleaning, binning, aggregation, reshaping, windows,
joins, sampling, time series, matrices, chart statistics, features and models)."""
