"""Exceptions raised for invalid input data."""


class MissingColumnError(ValueError):
    """An input is missing a required column."""


class MalformedInputError(ValueError):
    """An input contains malformed rows or files and the job is configured to fail on them."""
