"""Text preprocessing for LLM training: filtering, deduplication, mixing and token output.

Operators take a document table with an integer ``doc_id`` and a ``text`` column, and ignore other
columns unless stated otherwise. Null text is treated as an empty string. Null ids are valid and
preserved in the output. Empty input produces empty output.
"""
