"""tabulon: batch exploration, cleaning and classical machine learning on Spark DataFrames.

Every job reads Parquet (or CSV / LIBSVM text) with Spark, expresses its work as
DataFrame operations that Catalyst can optimise, and returns its report as a
DataFrame.  Fitted models come from ``pyspark.ml`` and only model-sized values
(coefficients, centres, loadings, labels) ever reach the Spark driver.

Subpackages:

* ``sources``   -- declared table schemas, text readers (CSV, LIBSVM lines) and sinks.
* ``functions`` -- column expressions: math, dates, text, nested values, hash splits.
* ``operators`` -- reusable DataFrame operators: version picking, cleaning,
                   profiling, ranking, ordered sequences, evaluation.
* ``models``    -- thin, typed wrappers over ``pyspark.ml`` estimators that return
                   tidy DataFrames (coefficients, centres, rules, metrics).
* ``plans``     -- the jobs themselves, one function per report, each taking
                   ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` -- Structured Streaming jobs over landing folders of Parquet files.
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]
