"""Tests for the corpus operators. All texts, chats and personal data are synthetic."""
