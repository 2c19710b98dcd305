"""paddock: horse-racing analytics on Apache Spark.

Turns stored race, horse, pedigree and race-card pages into typed tables,
computes point-in-time form features and breeding statistics, trains and
applies top-three classifiers with MLlib, backtests staking rules against
recorded payouts and scores race cards from a stream of snapshots.

Every operator is a function from DataFrames to DataFrames.  The
``paddock.plans`` and ``paddock.streaming`` modules hold ready-made jobs
of the form ``job(spark, base)`` that read the source tables under
``base`` and return a DataFrame.
"""

__all__ = ["session"]
