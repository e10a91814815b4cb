"""Operators that turn raw web text into training data, and the jobs that run them."""
