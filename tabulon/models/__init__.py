"""``pyspark.ml`` pipelines with tidy, tabular reports of what they learned."""
