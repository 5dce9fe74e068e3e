"""Intermediate outputs of each operator in the study, for tracing a metric back to its source rows."""
