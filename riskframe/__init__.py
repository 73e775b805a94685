"""Spark-native loan-default analytics.

The package turns an applicant table and seven credit-history tables into one
applicant feature table, profiles and cleans it, trains and compares
classifiers with Spark ML, scores applicants in bulk and explains the scores.

Subpackages
-----------
sources    reading the raw tables with declared schemas, stored tables, CSV export
functions  column expressions shared by the operators (conditional counts,
           guarded means of ratios, non-finite scrubbing, seeded hashing)
operators  DataFrame operators: rollups, cleaning and feature estimators,
           sampling, profiling, metrics, models, explanations, tuning
plans      end-to-end jobs, one function per job, each taking a SparkSession
           and the folder that holds the raw tables
streaming  Structured Streaming versions of the rollups and of scoring
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
