"""Machine learning models. Features are built with DataFrames, and models are fit with Spark ML."""
