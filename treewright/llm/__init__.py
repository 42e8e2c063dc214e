"""Text corpus preparation for language-model training: extraction, filtering, deduplication, scoring and mixing.

Operators take documents with the columns ``doc_id`` (an integer), ``text``, ``lang`` and ``source``, or the subset
they need. Unless documented otherwise, an operator returns every input row once with its result columns appended.
Result columns overwrite input columns of the same name, all other columns pass through regardless of name, and
empty input produces empty output. A *word* is a run of characters other than ASCII whitespace.
"""
