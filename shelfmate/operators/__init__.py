"""DataFrame-to-DataFrame transformations.

Operators that can fan out rows collect input statistics to plan their partitioning, so calling
one triggers small Spark jobs and scans its input more than once. Pass them stored tables or the
result of :func:`shelfmate.sources.scratch.materialize` rather than an expensive query plan.
"""
