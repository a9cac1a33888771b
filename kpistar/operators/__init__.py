"""Operators of the reporting model: views, bridges, measures, checks."""
