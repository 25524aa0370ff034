"""Operators that turn a raw text corpus into training data. Not required by the rest of the library."""
