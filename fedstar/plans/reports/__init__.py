"""Metrics and reports over any `StarSchema`: either a stored warehouse or a load that has not been persisted."""
