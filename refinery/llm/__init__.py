"""Operators and jobs that turn raw documents and web pages into training text."""
