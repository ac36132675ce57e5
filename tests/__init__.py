"""Tests for the buyerlens library."""
