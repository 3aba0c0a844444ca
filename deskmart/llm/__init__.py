"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Texts are never truncated. Null text is treated as an empty string.
- Each input row produces one output row. Rows are never merged, even if they are duplicates or have a null id.
- Only the columns named in a call are read. Output columns overwrite existing columns of the same name.
- Results are independent of row order and partitioning, apart from floating-point rounding.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.

Nothing else in the library depends on this package.
"""
