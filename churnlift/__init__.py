"""churnlift: churn and outreach-uplift analytics as Spark jobs.

Subpackages:

* ``sources``: declared input schemas and readers, the ranked CSV writer and
  versioned keyed tables.
* ``functions``: column expressions shared by the jobs.
* ``operators``: features, ranking and running sums, scorers, the S-learner,
  targeting, metrics and input checks, each a function from DataFrames to a
  DataFrame.
* ``plans``: jobs of ``(spark, folder)`` composed from the operators.
* ``streaming``: the same jobs over log streams.
"""
