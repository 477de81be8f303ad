"""Operators that prepare text for training language models, and their jobs.

Each module holds one operator: general functions over a DataFrame with an id
and a text column, and the job that applies them to a folder of tables.
"""
