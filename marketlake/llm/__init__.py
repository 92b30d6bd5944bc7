"""Preparing text, chats and vectors for training language models.

Each module holds one operator as DataFrame functions; ``jobs`` applies them to
whole tables.  Nothing else in the library imports this package.
"""
