"""Example queries over the profile dataset, each a function of ``(spark, data_dir)``.

They show how the operators and jobs fit together. They use an example key and the stub service, so
their output is not secure. Writes go to a new directory under the scratch root. A ``<NAME>_SQL``
constant next to a query is an independent reference implementation in DuckDB SQL.
"""
