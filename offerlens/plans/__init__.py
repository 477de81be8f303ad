"""Jobs over the four input tables. Each public job has a ``(spark, folder)``
entry point that reads the tables from ``folder`` and returns a DataFrame,
and a ``*_from`` form that takes DataFrames."""
