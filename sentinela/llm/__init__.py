"""Operators that turn raw text, pages and conversations into training data."""
