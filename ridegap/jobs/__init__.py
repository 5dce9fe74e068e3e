"""Batch jobs that validate inputs, write results and log summaries.

``run`` functions take paths to raw source files. ``publish`` functions do the same work for a
:class:`ridegap.study.Study` backed by any input source. Both return a DataFrame that reads the written output.
"""
