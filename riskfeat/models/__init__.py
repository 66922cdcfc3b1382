"""Fitted preprocessing stages, learners, search loops and attribution."""
