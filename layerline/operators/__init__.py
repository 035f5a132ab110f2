"""Generic operators over DataFrames and catalog tables."""
