"""Operators that turn a raw text corpus into training data for language models.

They read the columns ``doc_id``, ``text`` and, for language-aware operators, ``lang``. Unless documented
otherwise, edge cases are handled as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is never truncated, regardless of length.
- Every input row produces a result, including rows with a null or duplicate ``doc_id``.
- An empty input produces an empty result with the usual schema.
- An operator that adds columns overwrites input columns of the same name and preserves all others.
"""
