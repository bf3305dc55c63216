"""Tests for the text operators. All texts, addresses, chat turns and credentials are synthetic."""
