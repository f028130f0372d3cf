"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take DataFrames and select only the columns they need, so extra input columns never
collide with internal ones. Nothing else in the library depends on this package.
"""
