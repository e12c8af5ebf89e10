"""Machine learning models. Parameters that grow with the data, such as per-word weights, are stored as DataFrames."""
