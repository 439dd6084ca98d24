"""Loan-default risk scoring on Spark: features, boosted trees, validation and blending."""

__version__ = "0.1.0"
