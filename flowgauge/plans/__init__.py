"""Named jobs over the site's tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only binds operators to tables; see the operators' docstrings for the exact semantics. Plans
that write take an optional ``output`` path, which defaults to a new directory in shared storage.
Plans never modify ``data_dir``.
"""
