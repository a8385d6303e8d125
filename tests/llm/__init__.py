"""Tests for the corpus operators. All texts, addresses, numbers and secrets in these tests are synthetic."""
