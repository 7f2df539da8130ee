"""Models trained on the fare table using Spark aggregations or Spark ML."""
