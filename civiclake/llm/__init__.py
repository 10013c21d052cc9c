"""Text preprocessing for language model training: extract, label, filter, deduplicate, mix and pack.

Nothing else in the library imports this package. Operators that add columns preserve all input rows and columns.
An output column overwrites any input column of the same name; no other name collisions are possible.
"""
