"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with an integer `doc_id` and a string `text`, or a text Column. They
process the full text, treat null text as empty, and ignore or pass through all other columns,
regardless of name. Nothing else in the library depends on this package.
"""
