"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its docstring says
otherwise, every operator follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Every input row gets a result, and identical rows get identical results.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- An empty corpus produces an empty DataFrame with the usual output schema.
"""
