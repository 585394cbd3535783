"""rarewatch: distributed analytics for rare events in card transactions.

The package profiles labelled transaction tables, prepares features, trains and
compares fraud classifiers, scores batch tables and live feeds, and publishes
daily score tables that are safe to rerun. Every operator is a plain function
over Spark DataFrames, so the work is planned by Catalyst and runs on executors;
only small aggregates ever reach the driver.

Sub-packages:

* ``functions``  -- column expressions shared by the operators.
* ``sources``    -- reading, validating and writing tables.
* ``operators``  -- profiling, distributions, order statistics, metrics,
  feature preparation, training and scoring.
* ``streaming``  -- Structured Streaming jobs over the transaction feed and
  landed CSV files.
* ``plans``      -- the named jobs: each takes ``(spark, data_dir)`` and
  returns a DataFrame built from the tables in ``data_dir``.
"""

__version__ = "0.1.0"
