"""Models trained on warehouse data with Spark ML.

Each model is stored as a small parameter table and applied with native column expressions, so scoring needs no
training data and runs as fast as any other query. Parameters are rounded to remove noise from floating-point
summation order, so retraining on the same data produces the same scores.
"""
