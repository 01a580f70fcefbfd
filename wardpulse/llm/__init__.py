"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this subpackage. Its operators take DataFrames and select
only the columns they need, so extra input columns never cause name collisions. Each task holds one
size-limited batch of texts in memory at a time, or a single text if it exceeds the limit.
"""
