"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them
to the ``documents``, ``pages`` and ``benchmark`` tables of a folder. Unless a
function says otherwise, a null text counts as an empty one, repeated rows are
separate documents, and an empty table gives an empty result.
"""
