"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
* Texts are never truncated. A very long text is processed as a separate chunk within its task.
* Ties are broken deterministically, as documented by each operator, and never by task execution order.
* Operators that score or classify rows return each input row exactly once, with results as additional columns.
  Duplicate rows get identical results, and empty input produces an empty result with the same schema.
* Result columns overwrite input columns of the same name. All other columns pass through unchanged.
* Intermediate results are materialized under ``spark.checkpoint.dir``, so jobs tolerate executor loss at any time.
"""
