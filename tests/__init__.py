"""Test suite for tellerlake."""
