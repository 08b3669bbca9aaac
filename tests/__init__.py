"""Tests for the fundscope library."""
