"""Operators that prepare text, chats and vectors for language-model training."""
