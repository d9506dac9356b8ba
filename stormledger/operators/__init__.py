"""Generic DataFrame operators with no disaster-specific logic."""
