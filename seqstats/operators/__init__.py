"""DataFrame -> DataFrame operators.

Every operator takes and returns a DataFrame and keeps the columns a caller
needs to trace a row back to its source (``file``, ``offset``) when present.
They compose with ``DataFrame.transform``.
"""
