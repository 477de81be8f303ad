"""Reusable DataFrame operators: cleaning, encoding, joins, statistics, ordering, metrics and the classifier."""
