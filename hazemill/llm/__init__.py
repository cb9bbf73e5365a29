"""Text corpus preprocessing for language model training.

Operators take **documents**: rows with a bigint ``doc_id`` and a ``text`` column. Unless documented
otherwise, every operator follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- All rows are processed, including duplicates and null ids. Empty input produces empty output.
- Other columns pass through regardless of name, unless an output column has the same name.

No other part of the library depends on this package.
"""
