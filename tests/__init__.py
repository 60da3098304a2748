"""Tests for the voltledger library."""
