"""Reusable DataFrame operators, parameterized by keys and rules, with no football-specific logic."""
