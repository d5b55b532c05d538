"""Corpus preparation: the operators that turn raw documents into training data."""
