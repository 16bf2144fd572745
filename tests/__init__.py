"""Tests for creditmart."""
