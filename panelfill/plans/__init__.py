"""Composed jobs: a survey's landed tables wired through the operators."""

from panelfill.plans.survey import Survey

__all__ = ["Survey"]
