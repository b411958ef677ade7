"""Operators for preparing language-model training text.

Each module holds one operator with a general interface (a DataFrame of
documents in, a DataFrame out) and a thin job ``(spark, root)`` that applies it
to the ``documents`` table below ``root``. Nothing else in the library imports
this package.
"""
