"""Credit default models on Spark MLlib: training, validation, scoring and feature importance."""
