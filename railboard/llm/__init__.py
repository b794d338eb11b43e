"""Operators that turn raw documents, pages and chat logs into language-model training data.

Nothing else in the library imports this package.
"""
