"""Tests for the corpus operators. All texts, chat turns and credentials are synthetic."""
