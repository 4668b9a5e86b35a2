"""tabclass: binary classification on large tables, built on Spark.

The library loads and profiles tabular data, cleans and labels rows, imputes
missing values, encodes categorical inputs, splits rows reproducibly by a keyed
hash, trains elastic-net logistic regression and linear SVMs as distributed
Spark jobs, tunes them on a hold-out set and reports predictions, coefficients,
accuracy and ROC AUC as DataFrames.

Sub-packages:

* ``tabclass.sources``   -- table and CSV readers, raw CSV line parsing.
* ``tabclass.functions`` -- reusable column expressions (keyed hash, labels, missing tests).
* ``tabclass.operators`` -- cleaning, profiling, splitting, encoding, training,
  scoring, metrics and tuning operators over DataFrames.
* ``tabclass.plans``     -- end-to-end jobs for the student-retention and
  passenger-survival data sets.
* ``tabclass.streaming`` -- Structured Streaming jobs: upserts, running counts,
  scoring and file loads that survive restarts.
"""

__version__ = "0.1.0"
