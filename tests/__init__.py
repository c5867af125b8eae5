"""Tests for playledger."""
