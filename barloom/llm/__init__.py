"""Text corpus preprocessing for language model training.

The operators are DataFrame transformations; ``queries`` applies them to a directory of tables.
Nothing else in barloom depends on this package.
"""
