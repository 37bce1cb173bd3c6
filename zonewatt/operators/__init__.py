"""DataFrame-to-DataFrame transformations.

Operators do not depend on storage paths or table names. They are lazy, except where a lookup table's size is checked
before broadcasting or a docstring states that a result is materialized.
"""
