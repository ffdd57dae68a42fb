"""Multiclass models not available in Spark ML, trained on size-bounded blocks of rows.

Tasks compute partial sums per block with NumPy and Spark aggregates them. Only model parameters and losses are
collected to the driver.
"""
