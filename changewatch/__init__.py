"""Detect revisions of published documents from captured registry pages using Spark."""

from changewatch.config import DEFAULT_RULES, DateRule, Rules, Run

__all__ = ["DEFAULT_RULES", "DateRule", "Rules", "Run"]
